WITH saved AS (
    SELECT file_day, globaleventid AS event_id, 'archive' AS found_in, count(*) AS copies
    FROM archived WHERE globaleventid IS NOT NULL GROUP BY ALL
),
delivered AS (
    SELECT file_day, globaleventid::VARCHAR AS event_id, 'feed' AS found_in, count(*) AS copies
    FROM feed SEMI JOIN day_files USING (file_day) GROUP BY ALL
)
SELECT * FROM saved ANTI JOIN delivered USING (file_day, event_id)
UNION ALL
SELECT * FROM delivered ANTI JOIN saved USING (file_day, event_id)
