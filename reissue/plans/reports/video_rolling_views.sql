SELECT video_id, activity_date, max(days_ago)::INTEGER AS age_days, whole_total(if(days_ago = 0, n, 0)) AS views,
    whole_total(if(days_ago < 7, n, 0)) AS views_7d, whole_total(if(days_ago < 28, n, 0)) AS views_28d,
    whole_total(n) AS views_to_date
FROM (
    SELECT video_id, this.activity_date, this.activity_date - earlier.activity_date AS days_ago, earlier.views AS n
    FROM video_days AS this JOIN video_days AS earlier USING (video_id)
)
WHERE days_ago >= 0
GROUP BY video_id, activity_date
