SELECT event_day, country, events, meetings FROM counted_days WHERE is_analysed
