SELECT table_name, column_name, bad_value, count(*) AS row_count, count(*) FILTER (is_current) AS blocking_rows
FROM malformed_cells GROUP BY ALL
