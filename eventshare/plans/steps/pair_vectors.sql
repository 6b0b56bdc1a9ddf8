WITH vectors AS (
    SELECT slice_start, list(country ORDER BY country) AS countries,
        list(mean ORDER BY country) AS means
    FROM matrix_cells GROUP BY ALL
)
SELECT pair_index, kind, from_slice, to_slice, a.countries,
    a.means AS from_vector, b.means AS to_vector
FROM report_pairs
JOIN vectors a ON a.slice_start = from_slice JOIN vectors b ON b.slice_start = to_slice
