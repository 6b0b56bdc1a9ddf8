SELECT event_day, list(country ORDER BY country) AS countries,
    list(prevalence ORDER BY country) AS prevalences
FROM all_days WHERE is_analysed GROUP BY ALL
