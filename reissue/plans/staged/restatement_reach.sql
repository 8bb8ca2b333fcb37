SELECT *, sum(views_moved) OVER (ORDER BY age_weeks) / nullif(sum(views_moved) OVER (), 0) AS share_so_far
FROM (
    SELECT floor(((s3_run_ts AT TIME ZONE 'UTC')::DATE - as_day(day)) / 7)::INTEGER AS age_weeks, count(*) AS versions,
        count(*) FILTER (payload IS DISTINCT FROM previous_payload) AS changed_versions,
        whole_total(abs(change)) AS views_moved
    FROM (SELECT *, as_integer(views)::BIGINT - as_integer(previous_views) AS change FROM daily_video_versions)
    WHERE previous_payload IS NOT NULL
    GROUP BY age_weeks
)
WHERE age_weeks IS NOT NULL
