WITH anchors AS (
    SELECT unnest(generate_series(min(file_day) + 365, max(file_day), INTERVAL 1 DAY))::DATE
        AS anchor_day
    FROM feed
),
means AS (
    SELECT anchor_day, country,
        avg(prevalence) FILTER (anchor_day - event_day BETWEEN 0 AND 4) AS a,
        avg(prevalence) FILTER (anchor_day - event_day BETWEEN 365 AND 369) AS b
    FROM anchors LEFT JOIN all_days ON is_analysed GROUP BY anchor_day, country
)
SELECT anchor_day, count(a) AS recent_countries, count(b) AS prior_countries,
    CASE WHEN count(a * b) = 5 THEN
        sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0)
    END AS similarity
FROM means GROUP BY anchor_day
