SELECT url, section_index, position, page_id, name, score FROM current_entries WHERE position < 5
