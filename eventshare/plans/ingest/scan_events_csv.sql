SELECT file_day, globaleventid, sqldate, dateadded, actor1name, actor1countrycode, eventcode,
    sourceurl
FROM archived
