SELECT page_id, section_index, position, name, score, score_text
FROM entries WHERE position >= section_size - 5
