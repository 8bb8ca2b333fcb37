-- The rows of every successful reply, as lists of text.
SELECT response_id, report_name, video_id, names,
    generate_subscripts(entries, 1)::INTEGER AS row_no, json_extract_string(unnest(entries), '$[*]') AS cells
FROM (
    SELECT *, json_extract_string(reply, '$.columnHeaders[*].name') AS names,
        json_extract(reply, '$.rows[*]') AS entries
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS reply FROM api_responses WHERE http_status = 200)
    WHERE json_type(reply, '$.columnHeaders') = 'ARRAY'
)
