SELECT event_day, actor1countrycode AS country, count(*) AS events,
    count(*) FILTER (is_meeting) AS meetings, count(DISTINCT file_day) AS files
FROM archived WHERE is_analysed AND event_day IS NOT NULL GROUP BY ALL
