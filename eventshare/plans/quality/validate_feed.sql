SELECT globaleventid, segment_ts, dateadded, actor1countrycode, eventcode,
    list_filter([
        CASE WHEN event_day IS NULL THEN 'bad_day' END,
        CASE WHEN NOT regexp_full_match(country, '[A-Z]{3}') THEN 'bad_country' END,
        CASE WHEN eventcode IS NULL THEN 'missing_code' END,
        CASE WHEN eventcode IS NOT NULL AND event_code IS NULL THEN 'unknown_code' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM feed LEFT JOIN event_codes ON event_code = eventcode WHERE len(reasons) > 0
