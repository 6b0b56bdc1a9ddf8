SELECT page_id, section_index, title, start_row, end_row, section_size AS entries FROM sections
