WITH means AS (
    SELECT country, avg(prevalence) FILTER (block_index = 0) AS a,
        avg(prevalence) FILTER (block_index = 1) AS b
    FROM counted_days GROUP BY ALL
)
SELECT url, count(coalesce(a, b)) AS observed_countries,
    CASE WHEN count(a * b) = count(coalesce(a, b)) THEN
        sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0)
    END AS similarity
FROM (SELECT DISTINCT url, country FROM current_entries WHERE position < 5)
LEFT JOIN means USING (country) GROUP BY url
