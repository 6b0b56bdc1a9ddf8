SELECT from_slice, to_slice, to_slice - from_slice AS days_apart
FROM report_pairs WHERE kind = 'consecutive'
