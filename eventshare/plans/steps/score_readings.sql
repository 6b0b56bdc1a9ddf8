SELECT score_text, count(*) AS entries, score FROM entries GROUP BY ALL
