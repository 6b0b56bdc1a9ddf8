SELECT day AS file_day, CASE WHEN row_count IS NULL THEN 'unavailable' ELSE 'loaded' END AS status,
    coalesce(row_count, 0) AS stored_rows
FROM calendar LEFT JOIN deliveries ON file_day = day
