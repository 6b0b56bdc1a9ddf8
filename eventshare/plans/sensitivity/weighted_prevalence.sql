SELECT country, block_index, avg(is_meeting::INT) AS by_rows,
    count(DISTINCT globaleventid) FILTER (is_meeting) / count(DISTINCT globaleventid) AS by_events,
    count(DISTINCT article) FILTER (is_meeting) / nullif(count(DISTINCT article), 0) AS by_articles,
    coalesce(sum(mentions) FILTER (is_meeting), 0) / nullif(sum(mentions), 0) AS by_mentions
FROM (
    SELECT *, try_cast(regexp_extract(nummentions, '^[0-9]{1,9}$') AS BIGINT) AS mentions
    FROM counted WHERE country IS NOT NULL
)
GROUP BY country, block_index
