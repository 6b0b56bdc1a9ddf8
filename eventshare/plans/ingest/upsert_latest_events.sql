SELECT globaleventid, min(segment_ts) OVER (PARTITION BY globaleventid) AS first_segment_ts,
    segment_ts AS last_segment_ts, dateadded, actor1countrycode, eventcode, nummentions
FROM feed QUALIFY row_number() OVER (PARTITION BY globaleventid ORDER BY segment_ts DESC) = 1
