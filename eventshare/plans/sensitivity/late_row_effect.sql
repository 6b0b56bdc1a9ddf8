WITH days AS (
    SELECT slice_start, country, event_day,
        count(*) AS n_all, avg(is_meeting::INT) AS p_all,
        count(*) FILTER (selected) AS n_selected,
        avg(is_meeting::INT) FILTER (selected) AS p_selected,
        count(*) FILTER (file_day = event_day) AS n_on_time,
        avg(is_meeting::INT) FILTER (file_day = event_day) AS p_on_time
    FROM (SELECT *, file_day IN (SELECT day FROM calendar) AS selected FROM feed)
    JOIN calendar ON day = event_day WHERE is_analysed GROUP BY 1, 2, 3
)
SELECT slice_start, country, sum(n_all)::BIGINT AS all_events, avg(p_all) AS all_mean,
    sum(n_selected)::BIGINT AS selected_events, avg(p_selected) AS selected_mean,
    sum(n_on_time)::BIGINT AS on_time_events, avg(p_on_time) AS on_time_mean
FROM days GROUP BY ALL
