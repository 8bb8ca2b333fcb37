SELECT response_id, row_no, payload[5] AS video_id, payload[1] AS day, payload[2] AS device_type, payload[6] AS views,
    payload[3] AS engaged_views, payload[4] AS estimated_minutes_watched
FROM reply_payloads WHERE report_name = 'report-devicetype'
