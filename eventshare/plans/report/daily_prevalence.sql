SELECT event_day, country, meetings, events, prevalence FROM all_days WHERE is_analysed
