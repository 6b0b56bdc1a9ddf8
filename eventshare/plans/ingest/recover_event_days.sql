WITH ballots AS (
    SELECT globaleventid, segment_ts, event_day AS added_day,
        try_strptime(regexp_extract(sourceurl, '/[0-9]{4}/[0-9]{2}/[0-9]{2}/'), '/%Y/%m/%d/')::DATE
            AS article_day,
        [event_day, article_day, file_day, reported_day] AS dates
    FROM feed
),
tallies AS (
    SELECT *, [len([other FOR other IN dates IF other = given]) FOR given IN dates] AS support
    FROM ballots
)
SELECT globaleventid, segment_ts, added_day, article_day,
    dates[list_position(support, list_max(support))] AS event_day, list_max(support) AS votes
FROM tallies WHERE added_day IS DISTINCT FROM event_day
