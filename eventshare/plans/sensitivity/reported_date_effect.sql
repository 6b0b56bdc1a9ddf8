WITH used AS (SELECT * FROM feed WHERE is_analysed AND file_day IN (SELECT day FROM calendar)),
reported AS (
    SELECT slice_start, country, sum(n)::BIGINT AS events, avg(share) AS mean
    FROM (
        SELECT slice_start, country, day, count(*) AS n, avg(is_meeting::INT) AS share
        FROM used JOIN calendar ON day = reported_day GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT slice_start, country, coalesce(a.events, 0) AS added_events, a.mean AS added_mean,
    coalesce(r.events, 0) AS reported_events, r.mean AS reported_mean
FROM analysed_means a FULL JOIN reported r USING (slice_start, country)
