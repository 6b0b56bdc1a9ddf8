SELECT country, n0 AS recent_events, m0 AS recent_meetings, n1 AS prior_events,
    m1 AS prior_meetings,
    CASE WHEN n0 > 0 AND n1 > 0 AND p > 0 AND p < 1 THEN
        (m0 / n0 - m1 / n1) / sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
    END AS z_score
FROM (
    SELECT country, avg(is_meeting::INT) AS p,
        count(*) FILTER (block_index = 0) AS n0,
        count(*) FILTER (block_index = 1) AS n1,
        count(*) FILTER (block_index = 0 AND is_meeting) AS m0,
        count(*) FILTER (block_index = 1 AND is_meeting) AS m1
    FROM counted WHERE country IS NOT NULL GROUP BY ALL
)
