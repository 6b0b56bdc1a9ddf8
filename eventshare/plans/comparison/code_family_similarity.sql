WITH families AS (
    SELECT eventrootcode AS family, count(*) FILTER (block_index = 0) AS recent_events,
        count(*) FILTER (block_index = 1) AS prior_events
    FROM counted WHERE is_analysed AND regexp_full_match(eventrootcode, '[0-9]{2}') GROUP BY ALL
),
shares AS (
    SELECT family, country, block_index, event_day,
        avg(coalesce(eventrootcode = family, false)::INT) AS share
    FROM counted, families WHERE is_analysed GROUP BY family, country, block_index, event_day
),
means AS (
    SELECT family, country, avg(share) FILTER (block_index = 0) AS a,
        avg(share) FILTER (block_index = 1) AS b
    FROM shares GROUP BY ALL
)
SELECT family, recent_events, prior_events,
    CASE WHEN count(a * b) = count(*) THEN
        sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0)
    END AS similarity
FROM families JOIN means USING (family) GROUP BY 1, 2, 3
