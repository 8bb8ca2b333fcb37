-- The rows of sound runs, in payload order.
SELECT * FROM sound_object_rows JOIN judged_runs USING (report_name, run_ts, s3_run_ts) WHERE fault IS NULL
