SELECT video_id, count(*) AS total_keys, count(*) FILTER (is_stale) AS stale_keys,
    min(last_run) FILTER (is_stale) AS oldest_run, max(last_run) FILTER (is_stale) AS newest_run,
    bool_and(is_stale) AS wholly_stale
FROM (
    SELECT video_id, max(s3_run_ts) AS last_run,
        bool_and(coalesce(s3_run_ts < (SELECT max(s3_run_ts) FROM raw_daily_video), false)) AS is_stale
    FROM raw_daily_video GROUP BY video_id, day
)
GROUP BY video_id HAVING stale_keys > 0
