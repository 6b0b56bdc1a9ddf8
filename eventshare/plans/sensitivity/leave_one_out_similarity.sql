WITH remaining AS (
    SELECT a.slice_start AS from_slice, o.country,
        sum(a.mean * b.mean) / nullif(sqrt(sum(a.mean ** 2) * sum(b.mean ** 2)), 0)
            AS similarity_without
    FROM matrix_cells a
    JOIN matrix_cells b ON b.country = a.country AND b.slice_start = a.slice_start - 365
    JOIN observed_countries o ON o.country != a.country
    GROUP BY 1, 2 HAVING count(a.mean * b.mean) = count(*)
)
SELECT from_slice AS slice_start, country AS omitted_country, similarity, similarity_without
FROM slice_cosines CROSS JOIN observed_countries LEFT JOIN remaining USING (from_slice, country)
WHERE to_slice = from_slice - 365
