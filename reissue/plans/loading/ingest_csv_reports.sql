SELECT file_name, target_table, status, if(status = 'loaded', line_count, 0) AS rows_added,
    rows_before + rows_added AS table_rows
FROM file_outcomes
