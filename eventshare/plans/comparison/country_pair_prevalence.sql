SELECT least(actor1countrycode, actor2countrycode) AS country_a,
    greatest(actor1countrycode, actor2countrycode) AS country_b,
    count(*) FILTER (block_index = 0) AS recent_events,
    count(*) FILTER (block_index = 1) AS prior_events,
    avg(is_meeting::INT) FILTER (block_index = 0) AS recent_prevalence,
    avg(is_meeting::INT) FILTER (block_index = 1) AS prior_prevalence
FROM counted WHERE actor1countrycode != actor2countrycode GROUP BY ALL
