SELECT globaleventid, segment_ts, event_day, country, is_meeting, block_index, slice_index,
    slice_start
FROM counted WHERE is_analysed
