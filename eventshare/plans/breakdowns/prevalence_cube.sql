SELECT grouping(month_start, country, actor_type) AS rollup_mask, month_start, country, actor_type,
    count(*) AS events, count(*) FILTER (is_meeting) AS meetings, avg(is_meeting::INT) AS prevalence
FROM (
    SELECT *, date_trunc('month', event_day)::DATE AS month_start, actor1type1code AS actor_type
    FROM feed WHERE event_day IS NOT NULL
)
GROUP BY CUBE (month_start, country, actor_type) HAVING count(*) > 0
