SELECT slice_start,
    max(mean) FILTER (country = 'AUS') AS aus,
    max(mean) FILTER (country = 'CAN') AS can,
    max(mean) FILTER (country = 'GBR') AS gbr,
    max(mean) FILTER (country = 'NZL') AS nzl,
    max(mean) FILTER (country = 'USA') AS usa
FROM analysed_means GROUP BY ALL
