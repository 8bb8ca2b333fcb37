-- The lake's data objects, with their report and run time.
SELECT *,
    CASE WHEN regexp_full_match(run_ts, '\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d') AND run_ts >= '0001'
        THEN try_strptime(run_ts, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' END AS s3_run_ts
FROM (
    SELECT *, split_part(object_key, '/', 3)[8:] AS report_name, split_part(object_key, '/', 4)[8:] AS run_ts
    FROM lake_objects
    WHERE regexp_full_match(
        object_key, 'raw/source=videoanalytics_v2/report=report-(timebased|devicetype)/run_ts=[^/]+/[^/]+\.parquet'
    )
)
JOIN known_reports USING (report_name)
