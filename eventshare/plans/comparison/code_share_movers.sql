WITH totals AS (
    SELECT country, count(*) FILTER (block_index = 0) AS n0, count(*) FILTER (block_index = 1) AS n1
    FROM counted GROUP BY ALL HAVING n0 > 0 AND n1 > 0
),
shares AS (
    SELECT country, eventcode,
        count(*) FILTER (block_index = 0) / n0 AS recent_share,
        count(*) FILTER (block_index = 1) / n1 AS prior_share
    FROM counted JOIN totals USING (country)
    WHERE eventcode IS NOT NULL GROUP BY country, eventcode, n0, n1
)
SELECT country,
    row_number() OVER (
        PARTITION BY country ORDER BY round(abs(recent_share - prior_share), 12) DESC, eventcode
    ) AS mover_rank,
    eventcode, recent_share, prior_share
FROM shares QUALIFY mover_rank <= 10
