SELECT country, isodow(added_at) AS iso_weekday,
    hour(added_at) * 4 + minute(added_at) // 15 AS quarter_hour,
    count(*) AS events, count(*) FILTER (is_meeting) AS meetings, avg(is_meeting::INT) AS prevalence
FROM feed WHERE is_analysed AND added_at IS NOT NULL GROUP BY ALL
