SELECT country,
    avg(is_meeting::INT) FILTER (block_index = 1 AND event_day < '2019-03-13') AS prior_before,
    avg(is_meeting::INT) FILTER (block_index = 1 AND event_day >= '2019-03-13') AS prior_after,
    avg(is_meeting::INT) FILTER (block_index = 0 AND event_day < '2020-03-12') AS recent_before,
    avg(is_meeting::INT) FILTER (block_index = 0 AND event_day >= '2020-03-12') AS recent_after,
    round((recent_after - recent_before) - (prior_after - prior_before), 12) AS effect
FROM counted WHERE country IS NOT NULL GROUP BY country
