WITH splits AS (
    SELECT country, block_index, a.event_day AS change_day,
        sum(b.events) FILTER (b.event_day < a.event_day) AS n1,
        sum(b.events) FILTER (b.event_day >= a.event_day) AS n2,
        sum(b.meetings) FILTER (b.event_day < a.event_day) / n1 AS share_before,
        sum(b.meetings) FILTER (b.event_day >= a.event_day) / n2 AS share_after
    FROM counted_days a JOIN counted_days b USING (country, block_index)
    GROUP BY 1, 2, 3 HAVING n1 > 0
)
SELECT country, block_index, change_day, share_before, share_after,
    n1 * n2 / (n1 + n2) * (share_before - share_after) ** 2 AS gain
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY country, block_index ORDER BY round(gain, 9) DESC, change_day) = 1
