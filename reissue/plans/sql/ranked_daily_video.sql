-- Adds the payload as a list, and a recency that is greater for the row that wins.
SELECT *,
    [comments, day, dislikes, engaged_views, estimated_minutes_watched, estimated_revenue,
        likes, shares, subscribers_gained, subscribers_lost, video_id, views] AS payload,
    row_number() OVER (
        ORDER BY s3_run_ts NULLS LAST, wh_loaded_at, comments NULLS FIRST, dislikes NULLS FIRST,
            engaged_views NULLS FIRST, estimated_minutes_watched NULLS FIRST, estimated_revenue NULLS FIRST,
            likes NULLS FIRST, shares NULLS FIRST, subscribers_gained NULLS FIRST, subscribers_lost NULLS FIRST,
            views NULLS FIRST
    ) AS recency
FROM $1
