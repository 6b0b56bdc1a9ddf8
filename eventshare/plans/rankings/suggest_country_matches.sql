WITH unknown AS (
    SELECT lower(name) AS name, count(*) AS entries FROM entries WHERE codes IS NULL GROUP BY 1
),
-- DuckDB counts edits in bytes, so each character is first mapped to a one-byte stand-in.
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY place) AS letters,
        string_agg(chr(place::INT), '' ORDER BY place) AS stand_ins
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter) AS place
        FROM (
            SELECT unnest(regexp_extract_all(name, '.')) AS letter FROM unknown
            UNION
            SELECT unnest(regexp_extract_all(spelling, '.')) FROM spellings
        )
    )
),
nearest AS (
    SELECT name, spelling AS suggestion, levenshtein(a, b) AS edits
    FROM (SELECT name, translate(name, letters, stand_ins) AS a FROM unknown, alphabet),
        (SELECT spelling, translate(spelling, letters, stand_ins) AS b FROM spellings, alphabet)
    WHERE edits <= 3 QUALIFY row_number() OVER (PARTITION BY name ORDER BY edits, spelling) = 1
)
SELECT name, entries, suggestion, edits FROM unknown LEFT JOIN nearest USING (name)
