SELECT event_day, list(country ORDER BY country) AS countries, list(n ORDER BY country) AS events,
    sum(moved)::BIGINT AS corrections
FROM (
    SELECT event_day, country, count(*) AS n, count(*) FILTER (file_day != event_day) AS moved
    FROM counted WHERE is_analysed GROUP BY event_day, country
)
GROUP BY event_day
