-- Each request's first successful attempt, if it has one.
SELECT report_name, video_id,
    arg_min(response_id, (attempt, response_id)) FILTER (is_reply) AS response_id,
    min(attempt) FILTER (is_reply) AS attempt
FROM (SELECT *, http_status = 200 AND attempt BETWEEN 1 AND 3 AS is_reply FROM api_responses)
GROUP BY report_name, video_id
