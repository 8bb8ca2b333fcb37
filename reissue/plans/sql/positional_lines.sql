-- Data lines bound by position, with their event year and fault.
SELECT file_id, line_no, report_name, file_name AS source_csv, refresh_date, data_year, payload,
    year(as_event_date(event_text))::INTEGER AS event_year,
    CASE
        WHEN len(fields) <> len(allowed) THEN 'bad_line'
        WHEN event_text IS NOT NULL AND event_year IS NULL THEN 'bad_date'
    END AS fault,
    fault IS NOT NULL AS is_faulty
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS payload, payload[date_place] AS event_text FROM data_lines)
