SELECT block_index, block_anchor, max(file_day) AS last_delivery,
    coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM calendar LEFT JOIN deliveries ON file_day = day GROUP BY 1, 2
