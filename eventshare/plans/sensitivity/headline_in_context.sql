WITH report AS (SELECT * FROM report_pairs JOIN slice_cosines USING (from_slice, to_slice))
SELECT b.pair_index, b.from_slice, b.to_slice, b.similarity,
    count(c.similarity) AS consecutive_pairs,
    avg((round(c.similarity, 9) < round(b.similarity, 9))::INT) AS share_less_alike
FROM report b LEFT JOIN report c ON c.kind = 'consecutive'
WHERE b.kind = 'block' AND b.from_slice != b.to_slice GROUP BY 1, 2, 3, 4
