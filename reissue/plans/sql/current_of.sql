-- All rows of each data year's newest export.
SELECT * FROM $1
QUALIFY rank() OVER (PARTITION BY split_part(source_csv, '-', 1) ORDER BY refresh_date DESC, source_csv) = 1
