SELECT video_id, activity_date + 1 AS gap_start,
    lead(activity_date) OVER (PARTITION BY video_id ORDER BY activity_date) - 1 AS gap_end,
    (gap_end - activity_date)::INTEGER AS missing_days
FROM (SELECT DISTINCT video_id, as_day(day) AS activity_date FROM raw_daily_video)
WHERE video_id IS NOT NULL AND activity_date IS NOT NULL
QUALIFY missing_days > 0
