SELECT event_day, country, count(*) FILTER (is_meeting) AS meetings,
    count(eventcode) AS coded_events,
    coalesce(avg(is_meeting::INT) FILTER (eventcode IS NOT NULL), 0) AS prevalence
FROM counted WHERE is_analysed GROUP BY event_day, country
