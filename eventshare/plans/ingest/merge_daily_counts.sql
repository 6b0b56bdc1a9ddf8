SELECT event_day, country, count(*) AS events, count(*) FILTER (is_meeting) AS meetings,
    avg(is_meeting::INT) AS prevalence, min(batch) AS first_batch, max(batch) AS last_batch
FROM (
    SELECT *,
        1 + (file_day >= '2020-01-01')::BIGINT + (file_day >= '2020-05-01')::BIGINT AS batch
    FROM feed
)
WHERE event_day IS NOT NULL AND country IS NOT NULL GROUP BY ALL
