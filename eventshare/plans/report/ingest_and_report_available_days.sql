WITH stored AS (
    SELECT file_day, event_day, actor1countrycode AS country, is_meeting
    FROM archived WHERE is_analysed
    UNION ALL
    SELECT file_day, event_day, country, is_meeting
    FROM feed ANTI JOIN day_files USING (file_day) WHERE is_analysed
),
means AS (
    SELECT slice_start, country, avg(share) AS mean
    FROM (
        SELECT slice_start, country, event_day, avg(is_meeting::INT) AS share
        FROM stored JOIN calendar ON day = event_day
        WHERE file_day IN (SELECT day FROM calendar) GROUP BY ALL
    )
    GROUP BY ALL
),
slices AS (SELECT DISTINCT slice_start FROM means),
pairs AS (
    SELECT 'consecutive' AS kind, NULL::BIGINT AS block_index, slice_start AS from_slice,
        lead(slice_start) OVER (ORDER BY slice_start) AS to_slice
    FROM slices
    UNION ALL
    SELECT 'block', block_index,
        first(slice_start ORDER BY abs(slice_start - DATE '2020-05-30'), slice_start DESC),
        first(slice_start ORDER BY abs(slice_start - block_anchor), slice_start DESC)
    FROM slices, (SELECT DISTINCT block_index, block_anchor FROM calendar) GROUP BY block_index
),
cosines AS (
    SELECT a.slice_start AS from_slice, b.slice_start AS to_slice,
        sum(a.mean * b.mean) / nullif(sqrt(sum(a.mean ** 2) * sum(b.mean ** 2)), 0) AS similarity
    FROM means a JOIN means b USING (country) GROUP BY 1, 2
    HAVING count(*) = (SELECT count(DISTINCT country) FROM means)
)
SELECT row_number() OVER (ORDER BY kind DESC, block_index, from_slice) - 1 AS pair_index,
    kind, from_slice, to_slice, similarity
FROM pairs LEFT JOIN cosines USING (from_slice, to_slice) WHERE to_slice IS NOT NULL
