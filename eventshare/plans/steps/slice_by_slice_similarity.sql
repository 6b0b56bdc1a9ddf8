SELECT DISTINCT slice_start + 365 * block_index::INT AS slice_start, similarity
FROM analysed_means LEFT JOIN slice_cosines
    ON from_slice = slice_start + 365 * block_index::INT AND to_slice = from_slice - 365
