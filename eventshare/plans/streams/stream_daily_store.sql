SELECT file_day, count(*) AS stored_rows, count(DISTINCT globaleventid) AS distinct_events,
    count(DISTINCT segment_ts) AS segments, max(segment_ts) AS last_segment_ts
FROM feed GROUP BY ALL
