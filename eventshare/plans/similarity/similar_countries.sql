SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_slices,
    sum(a.mean * b.mean) / nullif(sqrt(sum(a.mean ** 2) * sum(b.mean ** 2)), 0) AS similarity
FROM slice_means a JOIN slice_means b ON a.slice_start = b.slice_start AND a.country < b.country
GROUP BY 1, 2 HAVING count(*) >= 10
