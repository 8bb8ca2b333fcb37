-- The first fault of each run, and the rows that its history has of it.
SELECT *,
    (SELECT count(*) FROM video_rows WHERE table_name = target_table AND video_rows.s3_run_ts = runs.s3_run_ts)
        AS rows_before
FROM (
    SELECT report_name, target_table, run_ts, s3_run_ts, sum(row_count)::BIGINT AS row_count,
        CASE WHEN s3_run_ts IS NULL THEN 'bad_run_ts'
            ELSE arg_min(fault, list_position(['unreadable', 'bad_columns', 'bad_row'], fault)) END AS fault
    FROM judged_objects GROUP BY report_name, target_table, run_ts, s3_run_ts
) AS runs
