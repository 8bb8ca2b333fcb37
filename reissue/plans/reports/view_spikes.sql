SELECT video_id, this.activity_date, this.views,
    count(earlier.views)::INTEGER AS baseline_days, median(earlier.views) AS baseline_median
FROM video_days AS this JOIN video_days AS earlier USING (video_id)
WHERE this.activity_date - earlier.activity_date BETWEEN 1 AND 28
GROUP BY video_id, this.activity_date, this.views
HAVING baseline_days >= 7 AND this.views > greatest(4 * baseline_median, 20)
