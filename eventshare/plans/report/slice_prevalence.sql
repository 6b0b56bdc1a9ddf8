SELECT slice_start, country, observed_days, events, meetings, mean AS mean_prevalence,
    meetings / events AS pooled_prevalence
FROM slice_means
