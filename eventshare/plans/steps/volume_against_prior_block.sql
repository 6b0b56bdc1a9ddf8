SELECT a.file_day, a.row_count, a.file_day - 365 AS prior_day,
    coalesce(b.row_count, 0) AS prior_row_count
FROM deliveries a LEFT JOIN deliveries b ON b.file_day = a.file_day - 365
