SELECT report_name, response_id, row_no, payload[1] AS comments, payload[2] AS day, payload[3] AS dislikes,
    payload[4] AS engaged_views, payload[5] AS estimated_minutes_watched, payload[6] AS estimated_revenue,
    payload[7] AS likes, payload[8] AS shares, payload[9] AS subscribers_gained, payload[10] AS subscribers_lost,
    payload[11] AS video_id, payload[12] AS views
FROM reply_payloads WHERE report_name = 'report-timebased'
UNION ALL BY NAME
SELECT report_name, response_id, row_no, payload[1] AS day, payload[2] AS device_type, payload[3] AS engaged_views,
    payload[4] AS estimated_minutes_watched, payload[5] AS video_id, payload[6] AS views
FROM reply_payloads WHERE report_name = 'report-devicetype'
