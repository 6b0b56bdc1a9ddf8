-- Named steps shared by the statements beside the jobs, in DuckDB's dialect and with the default
-- settings. They are written for plainness, not speed, and share no logic with the Spark code.
WITH
feed AS (
    SELECT *,
        segment_ts::DATE AS file_day,
        actor1countrycode AS country,
        coalesce(eventcode IN ('036', '038', '043', '044'), false) AS is_meeting,
        coalesce(actor1countrycode IN ('NZL', 'AUS', 'GBR', 'USA', 'CAN'), false) AS is_analysed,
        try_strptime(regexp_extract(dateadded, '^[0-9]{8}'), '%Y%m%d')::DATE AS event_day,
        try_strptime(regexp_extract(dateadded, '^[0-9]{14}$'), '%Y%m%d%H%M%S') AS added_at,
        try_strptime(
            replace(regexp_extract(sqldate, '^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$'), '-', ''),
            '%Y%m%d')::DATE AS reported_day,
        CASE WHEN regexp_matches(sourceurl, '^https?://') THEN sourceurl END AS article,
        nullif(lower(regexp_extract(sourceurl, '^https?://([^/:?#]+)', 1)), '') AS host
    FROM feed_events
),
deliveries AS (SELECT file_day, count(*) AS row_count FROM feed GROUP BY ALL),
calendar AS (
    SELECT block_index, slice_index,
        DATE '2020-05-30' - (block_index * 365)::INT AS block_anchor,
        block_anchor - 179 AS block_start,
        block_anchor - (slice_index * 5 + 4)::INT AS slice_start,
        slice_start + days_in::INT AS day
    FROM range(2) b(block_index), range(36) s(slice_index), range(5) d(days_in)
),
-- Rows that were both dated and delivered within the calendar.
counted AS (
    SELECT * FROM feed JOIN calendar ON day = event_day
    WHERE file_day IN (SELECT day FROM calendar)
),
all_days AS (
    SELECT event_day, country, is_analysed, count(*) AS events,
        count(*) FILTER (is_meeting) AS meetings, avg(is_meeting::INT) AS prevalence
    FROM feed WHERE event_day IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
counted_days AS (
    SELECT block_index, block_start, slice_start, event_day, country, is_analysed,
        count(*) AS events, count(*) FILTER (is_meeting) AS meetings,
        avg(is_meeting::INT) AS prevalence
    FROM counted WHERE country IS NOT NULL GROUP BY ALL
),
slice_means AS (
    SELECT block_index, slice_start, country, is_analysed, count(*) AS observed_days,
        sum(events)::BIGINT AS events, sum(meetings)::BIGINT AS meetings, avg(prevalence) AS mean
    FROM counted_days GROUP BY ALL
),
analysed_means AS (SELECT * FROM slice_means WHERE is_analysed),
observed_slices AS (SELECT DISTINCT slice_start FROM analysed_means),
observed_countries AS (SELECT DISTINCT country FROM analysed_means),
-- Every observed slice and observed country, with a null mean where the slice lacks the country.
matrix_cells AS (
    SELECT slice_start, country, mean
    FROM observed_slices CROSS JOIN observed_countries
    LEFT JOIN analysed_means USING (slice_start, country)
),
slice_cosines AS (
    SELECT a.slice_start AS from_slice, b.slice_start AS to_slice,
        CASE WHEN count(a.mean * b.mean) = count(*) THEN
            sum(a.mean * b.mean) / nullif(sqrt(sum(a.mean ** 2) * sum(b.mean ** 2)), 0)
        END AS similarity
    FROM matrix_cells a JOIN matrix_cells b USING (country) GROUP BY 1, 2
),
report_pairs AS (
    SELECT row_number() OVER (ORDER BY kind DESC, block_index, from_slice) - 1 AS pair_index, *
    FROM (
        SELECT 'consecutive' AS kind, NULL::BIGINT AS block_index, slice_start AS from_slice,
            lead(slice_start) OVER (ORDER BY slice_start) AS to_slice
        FROM observed_slices
        UNION ALL
        SELECT 'block', block_index,
            first(slice_start ORDER BY abs(slice_start - DATE '2020-05-30'), slice_start DESC),
            first(slice_start ORDER BY abs(slice_start - block_anchor), slice_start DESC)
        FROM observed_slices, (SELECT DISTINCT block_index, block_anchor FROM calendar)
        GROUP BY block_index
    )
    WHERE to_slice IS NOT NULL
),

valid_studies AS (
    SELECT * FROM studies
    WHERE anchor_day IS NOT NULL AND codes IS NOT NULL AND countries IS NOT NULL
        AND slice_days >= 1 AND slices_per_block >= 1 AND block_every_days >= 1 AND block_count >= 1
),
study_slices AS (
    SELECT study_id, block_index, slice_index, anchor_day, slice_days,
        anchor_day - (block_index * block_every_days)::INT AS block_anchor,
        block_anchor - ((slice_index + 1) * slice_days - 1)::INT AS slice_start
    FROM valid_studies, range(block_count) b(block_index), range(slices_per_block) s(slice_index)
),
study_days AS (
    SELECT DISTINCT study_id, slice_start, slice_start + days_in::INT AS day
    FROM study_slices, range(slice_days) d(days_in)
),
study_means AS (
    SELECT study_id, slice_start, country, count(*) AS observed_days,
        sum(events)::BIGINT AS events, avg(share) AS mean_prevalence
    FROM (
        SELECT d.study_id, slice_start, event_day, country, count(*) AS events,
            avg(coalesce(list_contains(codes, eventcode), false)::INT) AS share
        FROM feed JOIN study_days d ON day = event_day JOIN valid_studies USING (study_id)
        SEMI JOIN study_days f ON f.study_id = d.study_id AND f.day = file_day
        WHERE list_contains(countries, country)
        GROUP BY ALL
    )
    GROUP BY ALL
),

files AS (
    SELECT *,
        try_strptime(regexp_extract(file_name, '^events_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE
            AS file_day,
        string_split(lower(replace(header_line, '"', '')), ',') AS names
    FROM archive_files
),
day_files AS (SELECT * FROM files WHERE file_day IS NOT NULL),
file_lines AS (
    SELECT *,
        regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1) AS fields,
        coalesce(
            regexp_full_match(line_text, '([^"]|"[^"]*")*')
                AND len(fields) = len(names) AND line_text != header_line,
            false) AS is_well_formed
    FROM archive_lines JOIN files USING (file_name)
),
archived AS (
    SELECT file_day, field['globaleventid'] AS globaleventid, field['sqldate'] AS sqldate,
        field['dateadded'] AS dateadded, field['actor1name'] AS actor1name,
        field['actor1countrycode'] AS actor1countrycode, field['eventcode'] AS eventcode,
        field['sourceurl'] AS sourceurl, field['nummentions'] AS nummentions,
        field['avgtone'] AS avgtone,
        try_strptime(regexp_extract(dateadded, '^[0-9]{8}'), '%Y%m%d')::DATE AS event_day,
        coalesce(eventcode IN ('036', '038', '043', '044'), false) AS is_meeting,
        actor1countrycode IN ('NZL', 'AUS', 'GBR', 'USA', 'CAN') AS is_analysed
    FROM (
        SELECT file_day, map(names, list_transform(fields, lambda f:
            nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        )) AS field
        FROM file_lines WHERE is_well_formed AND file_day IS NOT NULL
    )
),

-- Patterns can read rankings whose tables are not nested and that use the entities named here.
page_markup AS (
    SELECT page_id, url, fetched_at, flatten(list_transform(
        regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
            '(?is)</ul>[^<]*<table(.*?)(?:</table>|$)', 1),
        lambda t: regexp_split_to_array(t, '(?i)<tr\b')[2:])) AS row_markup
    FROM ranking_pages
),
ranking_rows AS (
    SELECT page_id, url, fetched_at, row_index,
        MAP {'&amp;': '&', '&nbsp;': ' ', '&eacute;': 'é', '&mdash;': '—'} AS entities,
        list_filter(
            string_split(regexp_replace(markup, '(?i)<(t[dh])\b', '<<\1', 'g'), '<<'),
            lambda c: c ILIKE 'td%') AS cell_markup,
        list_transform(cell_markup, lambda c: regexp_extract_all(
            regexp_replace('<' || c, '<("[^"]*"|[^>"])*>', '', 'g'), '&#?\w+;|[^&]+|&')) AS pieces,
        list_transform(pieces, lambda c: trim(regexp_replace(
            coalesce(array_to_string(list_transform(c, lambda e:
                CASE
                    WHEN e LIKE '&#x%;' THEN chr(('0' || e[3:-2])::INT)
                    WHEN e LIKE '&#%;' THEN chr(e[3:-2]::INT)
                    ELSE coalesce(entities[e], e)
                END), ''), ''),
            '[\s\x{a0}]+', ' ', 'g'))) AS cells,
        list_position(list_transform(cell_markup,
            lambda c: regexp_matches(c, '(?i)^[^>]*colspan=["'']?5["'' >]')), true) AS title_cell,
        title_cell IS NOT NULL AS is_heading
    FROM (
        SELECT page_id, url, fetched_at, unnest(row_markup) AS markup,
            generate_subscripts(row_markup, 1) - 1 AS row_index
        FROM page_markup
    )
),
sectioned_rows AS (
    SELECT page_id, url, fetched_at, row_index, is_heading, cells[title_cell] AS title,
        NOT is_heading AND len(cells) >= 4 AS is_wide, cells[3] AS name, cells[4] AS score_text,
        CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN score_text::DOUBLE END AS score,
        count(*) FILTER (is_heading) OVER (PARTITION BY page_id ORDER BY row_index) - 1
            AS section_index
    FROM ranking_rows
),
sections AS (
    SELECT page_id, section_index, max(title) AS title, min(row_index) AS start_row,
        max(row_index) + 1 AS end_row, count(*) FILTER (is_wide) AS section_size
    FROM sectioned_rows WHERE section_index >= 0 GROUP BY ALL
),
spellings AS (
    SELECT lower(country_name) AS spelling, list(DISTINCT country_code) AS codes
    FROM country_names WHERE country_code IS NOT NULL GROUP BY ALL
),
entries AS (
    SELECT page_id, url, fetched_at, section_index, s.title, section_size, name, score, score_text,
        row_number() OVER (PARTITION BY page_id, section_index ORDER BY row_index) - 1 AS position,
        codes, CASE WHEN len(codes) = 1 THEN codes[1] END AS country
    FROM sectioned_rows JOIN sections s USING (page_id, section_index)
    LEFT JOIN spellings ON spelling = lower(name)
    WHERE is_wide
),
current_entries AS (
    SELECT * FROM entries
    QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
-- The snapshot that counts for each url and fetch time, and when the next one was fetched.
snapshots AS (
    SELECT url, fetched_at, max(page_id) AS page_id,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at) AS snapshot_number,
        lead(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS next_fetched_at
    FROM entries GROUP BY url, fetched_at
)
