SELECT slice_start, event_day, country, prevalence FROM counted_days WHERE is_analysed
