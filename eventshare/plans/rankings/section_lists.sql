SELECT page_id, section_index, coalesce(names, []) AS names, coalesce(scores, []) AS scores
FROM sections LEFT JOIN (
    SELECT page_id, section_index, list(name ORDER BY position) AS names,
        list(score ORDER BY position) AS scores
    FROM entries GROUP BY ALL
) USING (page_id, section_index)
