WITH absent AS (
    SELECT c.country, calendar.block_index, day,
        day - row_number() OVER (PARTITION BY c.country ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT country FROM counted_days) c CROSS JOIN calendar
    ANTI JOIN counted_days d ON d.country = c.country AND event_day = day
)
SELECT country, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days, block_index
FROM absent GROUP BY country, block_index, run HAVING count(*) >= 5
