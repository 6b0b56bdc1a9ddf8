SELECT pair_index, kind, from_slice, to_slice, similarity
FROM report_pairs JOIN slice_cosines USING (from_slice, to_slice)
