WITH restored AS (
    SELECT file_day, count(line_id) AS line_count
    FROM day_files LEFT JOIN archive_lines USING (file_name) GROUP BY ALL
)
SELECT file_day, file_day IN (SELECT day FROM calendar) AS in_calendar,
    CASE
        WHEN line_count IS NOT NULL THEN 'restored'
        WHEN row_count IS NOT NULL THEN 'loaded'
        ELSE 'unavailable'
    END AS status,
    coalesce(line_count, row_count, 0) AS stored_rows
FROM (SELECT day AS file_day FROM calendar UNION SELECT file_day FROM day_files)
LEFT JOIN restored USING (file_day) LEFT JOIN deliveries USING (file_day)
