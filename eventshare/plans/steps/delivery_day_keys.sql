SELECT file_day, row_count, strftime(file_day, '%Y%m%d') AS day_key FROM deliveries
