WITH points AS (
    SELECT country, block_index, event_day - block_start AS x, prevalence AS y FROM counted_days
),
fits AS (
    SELECT country, block_index, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM points GROUP BY ALL HAVING count(*) >= 10
)
SELECT country, block_index, count(*) AS observed_days, round(b, 12) AS slope,
    round(a, 12) AS intercept, round(sqrt(avg((y - a - b * x) ** 2)), 12) AS rmse
FROM points JOIN fits USING (country, block_index) GROUP BY country, block_index, a, b
