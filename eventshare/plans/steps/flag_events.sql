SELECT globaleventid, segment_ts, country, event_day, is_meeting FROM feed WHERE is_analysed
