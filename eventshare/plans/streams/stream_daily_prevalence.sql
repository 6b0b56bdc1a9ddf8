SELECT event_day, country, count(*) AS events, count(*) FILTER (is_meeting) AS meetings,
    avg(is_meeting::INT) AS prevalence, count(*) FILTER (file_day > event_day) AS late_events
FROM feed WHERE event_day IS NOT NULL AND country IS NOT NULL GROUP BY event_day, country
