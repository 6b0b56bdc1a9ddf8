WITH slices AS (SELECT DISTINCT study_id, slice_start FROM study_means),
blocks AS (SELECT DISTINCT study_id, block_index, anchor_day, block_anchor FROM study_slices),
pairs AS (
    SELECT study_id, 'consecutive' AS kind, NULL::BIGINT AS block_index, slice_start AS from_slice,
        lead(slice_start) OVER (PARTITION BY study_id ORDER BY slice_start) AS to_slice
    FROM slices
    UNION ALL
    SELECT study_id, 'block', block_index,
        first(slice_start ORDER BY abs(slice_start - anchor_day), slice_start DESC),
        first(slice_start ORDER BY abs(slice_start - block_anchor), slice_start DESC)
    FROM slices JOIN blocks USING (study_id) GROUP BY study_id, block_index
),
cells AS (
    SELECT study_id, slice_start, country, mean_prevalence AS mean,
        count(DISTINCT country) OVER (PARTITION BY study_id) AS countries
    FROM study_means
),
cosines AS (
    SELECT study_id, a.slice_start AS from_slice, b.slice_start AS to_slice,
        sum(a.mean * b.mean) / nullif(sqrt(sum(a.mean ** 2) * sum(b.mean ** 2)), 0) AS similarity
    FROM cells a JOIN cells b USING (study_id, country)
    GROUP BY 1, 2, 3 HAVING count(*) = max(a.countries)
)
SELECT study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY kind DESC, block_index, from_slice) - 1
        AS pair_index,
    kind, from_slice, to_slice, similarity
FROM pairs LEFT JOIN cosines USING (study_id, from_slice, to_slice) WHERE to_slice IS NOT NULL
