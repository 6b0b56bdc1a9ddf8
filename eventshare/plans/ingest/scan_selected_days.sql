SELECT file_day, dateadded, actor1countrycode, eventcode
FROM archived WHERE file_day IN (SELECT day FROM calendar)
