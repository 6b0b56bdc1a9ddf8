SELECT file_day, globaleventid, nullif(dateadded, '') AS dateadded,
    nullif(actor1name, '') AS actor1name, nullif(actor1countrycode, '') AS actor1countrycode,
    nullif(eventcode, '') AS eventcode, nullif(actiongeo_fullname, '') AS actiongeo_fullname,
    nullif(sourceurl, '') AS sourceurl
FROM feed
