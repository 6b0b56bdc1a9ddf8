WITH days AS (
    SELECT unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day
    FROM feed
),
quartered AS (SELECT *, hour(segment_ts) * 4 + minute(segment_ts) // 15 AS quarter FROM feed),
totals AS (
    SELECT file_day, count(*) AS row_count, count(DISTINCT quarter) AS segments,
        count(*) - count(DISTINCT (globaleventid, segment_ts)) AS repeated_rows
    FROM quartered GROUP BY ALL
),
absent AS (
    SELECT file_day, quarter - row_number() OVER (PARTITION BY file_day ORDER BY quarter) AS run
    FROM days CROSS JOIN range(96) q(quarter) ANTI JOIN quartered USING (file_day, quarter)
),
gaps AS (
    SELECT file_day, max(length) AS longest_gap
    FROM (SELECT file_day, run, count(*) AS length FROM absent GROUP BY ALL) GROUP BY ALL
)
SELECT file_day, coalesce(row_count, 0) AS row_count, coalesce(repeated_rows, 0) AS repeated_rows,
    coalesce(segments, 0) AS segments, coalesce(longest_gap, 0) AS longest_gap
FROM days LEFT JOIN totals USING (file_day) LEFT JOIN gaps USING (file_day)
