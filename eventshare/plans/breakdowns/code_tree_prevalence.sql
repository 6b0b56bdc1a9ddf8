WITH RECURSIVE subtree AS (
    SELECT event_code AS root, event_code AS code FROM event_codes
    UNION
    SELECT root, event_code FROM subtree JOIN event_codes ON parent_code = code
)
SELECT root AS event_code, count(DISTINCT code) AS subtree_codes,
    count(eventcode) FILTER (code = root) AS own_events, count(eventcode) AS subtree_events,
    count(eventcode) / nullif((SELECT count(*) FROM feed), 0) AS prevalence
FROM subtree LEFT JOIN feed ON eventcode = code GROUP BY root
