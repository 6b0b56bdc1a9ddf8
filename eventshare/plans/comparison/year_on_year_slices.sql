SELECT slice_start, country, recent_mean, prior_mean, recent_mean / nullif(prior_mean, 0) AS ratio
FROM (SELECT slice_start, country, mean AS recent_mean FROM slice_means WHERE block_index = 0)
FULL JOIN (
    SELECT slice_start + 365 AS slice_start, country, mean AS prior_mean
    FROM slice_means WHERE block_index = 1
) USING (slice_start, country)
