WITH scanned AS (
    SELECT report_name, object_key, s3_run_ts, len(cells) = len(column_names) AS is_whole,
        map(allowed, [cells[list_position(column_names, name)] FOR name IN allowed]) AS cell
    FROM lake_rows JOIN judged_objects USING (object_id)
    WHERE coalesce(fault, 'bad_row') = 'bad_row' AND s3_run_ts IS NOT NULL
)
SELECT report_name, object_key, s3_run_ts, count(*) AS missing_rows FROM scanned WHERE is_whole IS NOT TRUE GROUP BY ALL
UNION ALL BY NAME
SELECT report_name, object_key, s3_run_ts,
    cell['comments'] AS comments, cell['day'] AS day, cell['dislikes'] AS dislikes,
    cell['engagedViews'] AS engaged_views, cell['estimatedMinutesWatched'] AS estimated_minutes_watched,
    cell['estimatedRevenue'] AS estimated_revenue, cell['likes'] AS likes, cell['shares'] AS shares,
    cell['subscribersGained'] AS subscribers_gained, cell['subscribersLost'] AS subscribers_lost,
    cell['video_id'] AS video_id, cell['views'] AS views, cell['deviceType'] AS device_type
FROM scanned WHERE is_whole
