SELECT page_id, section_index, position, name, score, score_text
FROM entries WHERE section_index = 0 AND position < 5
