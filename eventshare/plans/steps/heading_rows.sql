SELECT page_id, row_index, cells FROM ranking_rows WHERE is_heading
