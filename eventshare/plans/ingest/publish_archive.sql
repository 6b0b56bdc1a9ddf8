SELECT min(file_day) AS first_day, max(file_day) AS last_day, count(*) AS day_files,
    sum(row_count)::BIGINT AS stored_rows
FROM (
    SELECT *, file_day - (row_number() OVER (ORDER BY file_day))::INT AS run
    FROM deliveries WHERE file_day IN (SELECT day FROM calendar)
)
GROUP BY run, date_trunc('month', file_day)
