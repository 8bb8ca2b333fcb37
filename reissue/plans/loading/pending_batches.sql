SELECT * FROM (
    SELECT target_table AS table_name, file_name AS batch, midnight_of(refresh_date) AS version_time, arrived_at
    FROM named_files
    UNION ALL
    SELECT target_table, run_ts, s3_run_ts, max(arrived_at) FROM data_objects WHERE s3_run_ts IS NOT NULL GROUP BY ALL
)
ANTI JOIN loaded_rows USING (table_name, batch)
