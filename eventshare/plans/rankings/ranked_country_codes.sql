SELECT url, section_index, position, name, title AS classification, country AS country_code,
    CASE coalesce(len(codes), 0) WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
        AS match_status
FROM current_entries
