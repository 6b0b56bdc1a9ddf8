SELECT time_bucket(INTERVAL 6 HOUR, segment_ts) - to_hours(6 * steps) AS window_start, country,
    count(*) AS events, count(*) FILTER (is_meeting) AS meetings, avg(is_meeting::INT) AS prevalence
FROM feed, range(4) s(steps) WHERE is_analysed GROUP BY ALL
