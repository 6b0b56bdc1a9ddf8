WITH tested AS (
    SELECT a.country, a.event_day, a.events, a.meetings, sum(b.meetings) / sum(b.events) AS baseline
    FROM all_days a JOIN all_days b
        ON a.country = b.country AND a.event_day - b.event_day BETWEEN 1 AND 28
    WHERE a.events >= 3 GROUP BY 1, 2, 3, 4
    HAVING sum(b.events) >= 20 AND baseline > 0 AND baseline < 1
)
SELECT *, (meetings - events * baseline) / sqrt(events * baseline * (1 - baseline)) AS z_score
FROM tested WHERE round(abs(z_score), 9) >= 3
