SELECT pair_index, from_slice, to_slice FROM report_pairs WHERE kind = 'block'
