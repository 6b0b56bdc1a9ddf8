WITH usual AS (
    SELECT header_line FROM files WHERE header_line IS NOT NULL
    GROUP BY header_line ORDER BY count(*) DESC, header_line LIMIT 1
)
SELECT f.file_name, f.file_day,
    CASE
        WHEN f.header_line IS NULL THEN 'missing'
        WHEN NOT list_has_all(f.names, ['dateadded', 'actor1countrycode', 'eventcode'])
            THEN 'unusable'
        WHEN f.header_line = (SELECT header_line FROM usual) THEN 'usual'
        ELSE 'different'
    END AS header_status,
    count(line_id) AS line_count,
    count(*) FILTER (line_text = f.header_line) AS header_repeats,
    count(*) FILTER (is_well_formed) AS good_lines,
    line_count - header_repeats - good_lines AS bad_lines
FROM files f LEFT JOIN file_lines l ON l.file_name = f.file_name GROUP BY 1, 2, 3
