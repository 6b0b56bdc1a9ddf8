WITH versions AS (
    SELECT DISTINCT globaleventid, slice_start, event_day, country, is_meeting
    FROM counted
    SEMI JOIN (SELECT globaleventid, max(segment_ts) AS segment_ts FROM feed GROUP BY 1)
        USING (globaleventid, segment_ts)
    WHERE is_analysed
),
latest AS (
    SELECT slice_start, country, sum(n)::BIGINT AS events, avg(share) AS mean
    FROM (
        SELECT slice_start, country, event_day, count(*) AS n, avg(is_meeting::INT) AS share
        FROM versions GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT slice_start, country, a.events AS delivered_events, a.mean AS delivered_mean,
    coalesce(l.events, 0) AS latest_events, l.mean AS latest_mean
FROM analysed_means a LEFT JOIN latest l USING (slice_start, country)
