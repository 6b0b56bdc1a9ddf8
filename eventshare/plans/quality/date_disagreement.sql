SELECT file_day, count(*) AS row_count,
    count(*) FILTER (event_day = file_day) AS same_day,
    count(*) FILTER (event_day < file_day) AS earlier_day,
    count(*) FILTER (event_day > file_day) AS later_day,
    count(*) FILTER (event_day IS NULL) AS no_day,
    max(file_day - event_day) AS max_delay_days,
    count(*) FILTER (reported_day != file_day) AS sqldate_differs
FROM feed GROUP BY file_day
