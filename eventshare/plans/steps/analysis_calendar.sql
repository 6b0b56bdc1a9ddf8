SELECT block_index, block_anchor, slice_index, slice_start, day AS file_day,
    coalesce(row_count, 0) AS row_count
FROM calendar LEFT JOIN deliveries ON file_day = day
