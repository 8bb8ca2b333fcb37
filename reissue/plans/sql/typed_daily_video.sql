-- The daily video rows in which typing loses no value.
SELECT * EXCLUDE (texts) FROM (
    SELECT as_day(raw.day) AS activity_date, video_id, as_integer(raw.views) AS views,
        as_integer(raw.engaged_views) AS engaged_views, as_integer(raw.estimated_minutes_watched) AS minutes_watched,
        as_amount(raw.estimated_revenue) AS ad_revenue_usd, as_integer(raw.likes) AS likes,
        as_integer(raw.dislikes) AS dislikes, as_integer(raw.shares) AS shares,
        as_integer(raw.subscribers_gained) AS subscribers_gained, as_integer(raw.subscribers_lost) AS subscribers_lost,
        s3_run_ts AS last_refreshed_utc,
        list_count([raw.day, raw.views, raw.engaged_views, raw.estimated_minutes_watched, raw.estimated_revenue,
            raw.likes, raw.dislikes, raw.shares, raw.subscribers_gained, raw.subscribers_lost]) AS texts
    FROM $1 AS raw
)
WHERE texts = list_count([year(activity_date), views, engaged_views, minutes_watched, ad_revenue_usd::DOUBLE,
    likes, dislikes, shares, subscribers_gained, subscribers_lost])
