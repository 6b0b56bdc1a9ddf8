SELECT from_slice AS slice_start,
    row_number() OVER (PARTITION BY from_slice ORDER BY round(similarity, 9) DESC, to_slice)
        AS match_rank,
    to_slice AS other_slice, similarity
FROM slice_cosines WHERE from_slice != to_slice AND similarity IS NOT NULL QUALIFY match_rank <= 3
