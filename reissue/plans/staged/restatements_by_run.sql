SELECT s3_run_ts, count(*) FILTER (previous_payload IS NULL) AS new_keys,
    count(previous_payload) FILTER (payload IS DISTINCT FROM previous_payload) AS changed_keys,
    count(*) FILTER (payload IS NOT DISTINCT FROM previous_payload) AS unchanged_keys,
    whole_total(greatest(change, 0)) AS views_raised, whole_total(greatest(-change, 0)) AS views_lowered
FROM (SELECT *, as_integer(views)::BIGINT - as_integer(previous_views) AS change FROM daily_video_versions)
GROUP BY s3_run_ts
