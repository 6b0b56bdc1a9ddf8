SELECT page_id, row_index, name, score_text, score FROM sectioned_rows WHERE is_wide
