SELECT sqldate, count(*) AS row_count, reported_day FROM feed GROUP BY ALL
