WITH flagged AS (
    SELECT article, bool_or(is_meeting) AS has_meeting
    FROM feed WHERE article IS NOT NULL GROUP BY ALL
)
SELECT eventcode, count(*) AS articles, count(*) FILTER (has_meeting) AS meeting_articles,
    avg(has_meeting::INT) / nullif((SELECT avg(has_meeting::INT) FROM flagged), 0) AS lift
FROM (SELECT DISTINCT article, eventcode FROM feed WHERE eventcode IS NOT NULL AND NOT is_meeting)
JOIN flagged USING (article) GROUP BY eventcode
