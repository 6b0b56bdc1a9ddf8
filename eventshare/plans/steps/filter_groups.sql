SELECT globaleventid, segment_ts, country, dateadded, eventcode FROM feed WHERE is_analysed
