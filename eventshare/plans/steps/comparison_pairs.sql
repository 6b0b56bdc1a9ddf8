SELECT pair_index, kind, from_slice, to_slice FROM report_pairs
