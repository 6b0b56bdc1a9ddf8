SELECT DISTINCT slice_start, block_index, slice_index
FROM calendar ANTI JOIN observed_slices USING (slice_start)
