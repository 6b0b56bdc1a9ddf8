SELECT page_id, row_index, cells, is_heading FROM ranking_rows
