WITH listed AS (
    SELECT * FROM entries JOIN snapshots USING (url, fetched_at, page_id)
    QUALIFY row_number() OVER (PARTITION BY page_id, name ORDER BY section_index, position) = 1
),
runs AS (
    SELECT *, snapshot_number
        - row_number() OVER (PARTITION BY url, name, title, score_text ORDER BY fetched_at) AS run
    FROM listed
)
SELECT url, name, min(fetched_at) AS valid_from,
    last(next_fetched_at ORDER BY fetched_at) AS valid_to, title AS classification, score_text
FROM runs GROUP BY url, name, title, score_text, run
