SELECT table_name, column_name, count(payload) AS row_count, count(payload) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM (SELECT *, payload[place] AS cell FROM payload_columns LEFT JOIN loaded_rows USING (table_name))
GROUP BY table_name, column_name
