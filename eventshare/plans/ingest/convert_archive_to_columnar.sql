SELECT file_day, event_day,
    try_strptime(regexp_extract(dateadded, '^[0-9]{14}$'), '%Y%m%d%H%M%S') AS added_at,
    try_cast(regexp_extract(globaleventid, '^[0-9]{1,18}$') AS BIGINT) AS globaleventid,
    actor1countrycode, eventcode,
    try_cast(regexp_extract(nummentions, '^[0-9]{1,18}$') AS BIGINT) AS nummentions,
    try_cast(regexp_extract(avgtone, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS avgtone
FROM archived
