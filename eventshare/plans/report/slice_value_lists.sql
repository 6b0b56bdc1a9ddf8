SELECT slice_start, country, list(event_day ORDER BY event_day) AS event_days,
    list(prevalence ORDER BY event_day) AS prevalences
FROM counted_days WHERE is_analysed GROUP BY ALL
