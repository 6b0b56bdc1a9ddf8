SELECT DISTINCT globaleventid, segment_ts, dateadded, actor1countrycode, eventcode FROM feed
