WITH targets AS (
    SELECT reported_day AS target_day, count(*) AS events
    FROM feed WHERE reported_day IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT target_day, events,
        coalesce(
            first(slice_start ORDER BY abs(slice_start - target_day), slice_start DESC),
            target_day) AS nearest_start
    FROM targets LEFT JOIN observed_slices ON true GROUP BY target_day, events
)
SELECT target_day, events, nearest_start AS slice_start, nearest_start - target_day AS offset_days
FROM nearest
