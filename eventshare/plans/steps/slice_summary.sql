SELECT block_index, slice_index, slice_start, list(day ORDER BY day DESC) AS day_list,
    count(row_count) AS delivered_days, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM calendar LEFT JOIN deliveries ON file_day = day GROUP BY 1, 2, 3
