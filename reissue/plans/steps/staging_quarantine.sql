SELECT table_name, malformed_columns, count(*) AS row_count
FROM (
    SELECT table_name, string_agg(column_name, ',' ORDER BY place) AS malformed_columns
    FROM malformed_cells WHERE is_current GROUP BY table_name, row_id
)
GROUP BY table_name, malformed_columns
