SELECT report_name, video_id,
    CASE WHEN response_id IS NULL THEN 'exhausted' WHEN n IS NULL THEN 'no_rows' ELSE 'ok' END AS outcome,
    coalesce(attempt, 3) AS attempts, [0, 2, 6][attempts] AS wait_seconds, coalesce(n, 0) AS reply_rows,
    EXISTS (SELECT 1 FROM video_list WHERE video_list.video_id = first_replies.video_id) AS listed
FROM first_replies
LEFT JOIN (SELECT response_id, count(*) AS n FROM reply_cells GROUP BY response_id) USING (response_id)
