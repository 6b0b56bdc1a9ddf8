SELECT file_day, strftime(file_day, 'events_%Y%m%d.csv') AS file_name, row_count,
    file_day IN (SELECT file_day FROM day_files) AS in_archive
FROM deliveries
