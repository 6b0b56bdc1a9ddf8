SELECT slice_start FROM observed_slices ORDER BY slice_start
