SELECT a.country, a.event_day, a.prevalence,
    avg(b.prevalence) FILTER (a.event_day - b.event_day < 5) AS mean_5d,
    avg(b.prevalence) AS mean_30d, count(*) AS days_30d
FROM all_days a JOIN all_days b
    ON a.country = b.country AND a.event_day - b.event_day BETWEEN 0 AND 29
GROUP BY 1, 2, 3
