SELECT study_id, block_index, slice_index, block_anchor, slice_start,
    list_transform(range(slice_days - 1, -1, -1), lambda i: slice_start + i::INT) AS day_list
FROM study_slices
