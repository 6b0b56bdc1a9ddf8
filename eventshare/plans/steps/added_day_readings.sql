SELECT dateadded[:8] AS day_text, count(*) AS row_count, event_day FROM feed GROUP BY ALL
