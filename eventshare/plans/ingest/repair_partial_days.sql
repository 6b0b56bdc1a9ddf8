WITH saved AS (
    SELECT d.file_day, count(a.file_day) AS rows_before
    FROM day_files d LEFT JOIN archived a ON a.file_day = d.file_day GROUP BY ALL
)
SELECT file_day, CASE WHEN row_count > rows_before THEN 'replaced' ELSE 'kept' END AS action,
    rows_before, greatest(rows_before, row_count) AS rows_after
FROM saved LEFT JOIN deliveries USING (file_day)
