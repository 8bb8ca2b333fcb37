WITH in_lake AS (SELECT target_table AS table_name, s3_run_ts, payload FROM sound_run_rows),
in_history AS (SELECT table_name, s3_run_ts, payload FROM video_rows WHERE s3_run_ts IS NOT NULL),
counted AS (
    SELECT table_name, s3_run_ts, count(*) FILTER (tag = 'stored') AS rows_before,
        count(*) FILTER (tag = 'missing') AS missing, count(*) FILTER (tag = 'surplus') AS surplus
    FROM (
        SELECT *, 'stored' AS tag FROM in_history
        UNION ALL SELECT *, 'missing' FROM (SELECT * FROM in_lake EXCEPT ALL SELECT * FROM in_history)
        UNION ALL SELECT *, 'surplus' FROM (SELECT * FROM in_history EXCEPT ALL SELECT * FROM in_lake)
    )
    GROUP BY ALL
)
SELECT table_name, s3_run_ts,
    CASE WHEN row_count IS NULL THEN 'unverifiable' WHEN missing + surplus = 0 THEN 'intact' ELSE 'repaired' END
        AS action,
    rows_before, row_count AS lake_rows, if(row_count IS NULL, NULL, missing) AS missing_rows,
    if(row_count IS NULL, NULL, surplus) AS surplus_rows, coalesce(row_count, rows_before) AS rows_after
FROM counted
LEFT JOIN (SELECT target_table AS table_name, s3_run_ts, row_count FROM judged_runs WHERE fault IS NULL)
    USING (table_name, s3_run_ts)
WHERE rows_before > 0
