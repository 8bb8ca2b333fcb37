-- What a pull lands, which is nothing if a request is exhausted.
SELECT report_name, payload, TIMESTAMPTZ '2025-09-05 12:00:00+00' AS s3_run_ts
FROM reply_payloads
WHERE response_id IN (SELECT response_id FROM listed_requests)
    AND NOT EXISTS (SELECT 1 FROM listed_requests WHERE response_id IS NULL)
