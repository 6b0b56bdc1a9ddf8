SELECT page_id, section_index, position, section_size, title, name FROM entries
