SELECT host, block_index, sum(n)::BIGINT AS events, sum(m)::BIGINT AS meetings,
    count(*) AS observed_days, avg(m / n) AS mean_prevalence
FROM (
    SELECT host, block_index, event_day, count(*) AS n, count(*) FILTER (is_meeting) AS m
    FROM counted WHERE host IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
