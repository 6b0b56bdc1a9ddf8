WITH delivered AS (
    SELECT * FROM calendar ANTI JOIN observed_slices USING (slice_start)
    LEFT JOIN feed ON file_day = day
),
claims AS (
    SELECT slice_start, event_day AS claimed_day FROM delivered WHERE is_analysed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY slice_start ORDER BY count(*) DESC, event_day DESC) = 1
)
SELECT slice_start, block_index, slice_index, count(file_day) AS delivered_rows,
    count(*) FILTER (is_analysed) AS analysed_rows, claimed_day,
    CASE
        WHEN delivered_rows = 0 THEN 'no_deliveries'
        WHEN analysed_rows = 0 THEN 'no_analysed_country'
        ELSE 'misdated'
    END AS cause
FROM delivered LEFT JOIN claims USING (slice_start)
GROUP BY slice_start, block_index, slice_index, claimed_day
