SELECT report_name, run_ts,
    CASE WHEN rows_before > 0 THEN 'already_loaded' ELSE coalesce(fault, if(row_count = 0, 'empty', 'loaded')) END
        AS status,
    if(status = 'loaded', row_count, 0) AS rows_added, rows_before + rows_added AS table_rows
FROM judged_runs
