SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_name,
    count(*) OVER (PARTITION BY content) AS group_size, len(content) AS line_count
FROM drop_files
JOIN (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM drop_lines GROUP BY file_id) USING (file_id)
QUALIFY group_size > 1
