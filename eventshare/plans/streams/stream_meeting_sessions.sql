WITH pairs AS (
    SELECT least(actor1countrycode, actor2countrycode) AS country_a,
        greatest(actor1countrycode, actor2countrycode) AS country_b, segment_ts, count(*) AS n
    FROM feed WHERE is_meeting AND actor1countrycode != actor2countrycode GROUP BY ALL
),
marked AS (
    SELECT *, segment_ts > INTERVAL 24 HOUR
        + lag(segment_ts) OVER (PARTITION BY country_a, country_b ORDER BY segment_ts) AS is_new
    FROM pairs
),
numbered AS (
    SELECT *,
        count(*) FILTER (is_new) OVER (PARTITION BY country_a, country_b ORDER BY segment_ts)
            AS episode
    FROM marked
)
SELECT country_a, country_b, min(segment_ts) AS first_ts, max(segment_ts) AS last_ts,
    sum(n)::BIGINT AS meetings
FROM numbered GROUP BY country_a, country_b, episode
