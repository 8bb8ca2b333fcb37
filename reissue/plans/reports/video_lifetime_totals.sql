SELECT video_id, (SELECT min(title) FROM video_list WHERE video_list.video_id = totals.video_id) AS title,
    * EXCLUDE (video_id), 1000 * ad_revenue_usd::DOUBLE / nullif(views, 0) AS revenue_per_1000_views,
    rank() OVER (ORDER BY views DESC) AS views_rank
FROM (
    SELECT video_id, min(activity_date) AS first_date, max(activity_date) AS last_date, count(*) AS active_days,
        whole_total(views) AS views, whole_total(minutes_watched) AS minutes_watched,
        whole_total(subscribers_gained) - whole_total(subscribers_lost) AS net_subscribers,
        money_total(ad_revenue_usd) AS ad_revenue_usd
    FROM video_days GROUP BY video_id
) AS totals
