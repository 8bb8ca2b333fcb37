SELECT object_key, report_name, target_table, run_ts, s3_run_ts,
    count(*) OVER (PARTITION BY report_name, run_ts) AS run_objects
FROM data_objects
