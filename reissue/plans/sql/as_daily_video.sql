-- Payload lists under the columns of the daily video history.
SELECT payload[1] AS comments, payload[2] AS day, payload[3] AS dislikes, payload[4] AS engaged_views,
    payload[5] AS estimated_minutes_watched, payload[6] AS estimated_revenue, payload[7] AS likes,
    payload[8] AS shares, payload[9] AS subscribers_gained, payload[10] AS subscribers_lost,
    payload[11] AS video_id, payload[12] AS views, s3_run_ts, TIMESTAMPTZ '2025-09-05 12:00:00+00' AS wh_loaded_at
FROM $1 WHERE report_name = 'report-timebased'
