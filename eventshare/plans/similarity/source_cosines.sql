WITH units AS (
    SELECT host, eventcode, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY host)) AS weight
    FROM feed WHERE host IS NOT NULL AND eventcode IS NOT NULL GROUP BY host, eventcode
    QUALIFY sum(count(*)) OVER (PARTITION BY host) >= 20
),
hosts AS (SELECT DISTINCT host FROM units),
cosines AS (
    SELECT a.host, b.host AS other_host, sum(a.weight * b.weight) AS cosine
    FROM units a JOIN units b USING (eventcode) GROUP BY 1, 2
)
SELECT host, other_host, coalesce(cosine, 0) AS similarity,
    list_min(max(coalesce(cosine, 0), 5) OVER (PARTITION BY host)) AS fifth_highest
FROM (SELECT a.host, b.host AS other_host FROM hosts a JOIN hosts b ON a.host != b.host)
LEFT JOIN cosines USING (host, other_host)
