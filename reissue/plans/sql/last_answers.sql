-- A request without any record is answered at once and with nothing. An unrecorded attempt is a lost connection.
SELECT $1 AS report_name, ids.video_id,
    if(first_replies.video_id IS NULL, 1, coalesce(first_replies.attempt, 3)) AS attempts,
    if(first_replies.video_id IS NULL, 200, coalesce(answer.http_status, 0)) AS http_status, body
FROM (SELECT DISTINCT video_id FROM video_list WHERE video_id <> '') AS ids
LEFT JOIN first_replies ON first_replies.video_id = ids.video_id AND first_replies.report_name = $1
LEFT JOIN api_responses AS answer
    ON answer.video_id = ids.video_id AND answer.report_name = $1
        AND answer.attempt = coalesce(first_replies.attempt, 3)
QUALIFY row_number() OVER (PARTITION BY ids.video_id ORDER BY answer.http_status <> 200, answer.response_id) = 1
