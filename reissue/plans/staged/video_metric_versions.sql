WITH numbered AS (
    SELECT *, count(*) FILTER (payload IS DISTINCT FROM previous_payload)
        OVER (PARTITION BY video_id, day ORDER BY s3_run_ts)::INTEGER AS period_no
    FROM daily_video_versions
)
SELECT video_id, day, period_no, min(s3_run_ts) AS valid_from,
    lead(min(s3_run_ts)) OVER (PARTITION BY video_id, day ORDER BY period_no) AS valid_to, count(*) AS runs_seen,
    comments, dislikes, engaged_views, estimated_minutes_watched, estimated_revenue,
    likes, shares, subscribers_gained, subscribers_lost, views
FROM numbered
GROUP BY video_id, day, period_no, comments, dislikes, engaged_views, estimated_minutes_watched, estimated_revenue,
    likes, shares, subscribers_gained, subscribers_lost, views
