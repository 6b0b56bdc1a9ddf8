WITH site AS (
    SELECT * FROM snapshots WHERE url = 'https://atlas.example/lists/standing_of_countries'
),
tiers AS (
    SELECT page_id, country, first(title ORDER BY section_index, position) AS classification
    FROM entries GROUP BY ALL
)
SELECT date_trunc('month', file_day)::DATE AS month_start, classification, count(*) AS events,
    count(*) FILTER (is_meeting) AS meetings, avg(is_meeting::INT) AS prevalence
FROM feed ASOF LEFT JOIN site ON segment_ts >= fetched_at LEFT JOIN tiers USING (page_id, country)
GROUP BY ALL
