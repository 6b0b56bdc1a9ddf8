SELECT url, section_index, block_index, count(DISTINCT country) AS countries,
    coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(meetings), 0)::BIGINT AS meetings,
    sum(meetings) / sum(events) AS prevalence
FROM (SELECT DISTINCT url, section_index, country FROM current_entries WHERE country IS NOT NULL)
CROSS JOIN range(2) b(block_index) LEFT JOIN counted_days USING (country, block_index)
GROUP BY 1, 2, 3
