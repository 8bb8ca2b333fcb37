-- A line's identity and fault travel through the naming macros in place of source_csv.
WITH lines AS (
    SELECT report_name, payload, refresh_date,
        struct_pack(report_name, file_name := source_csv, line_no, fault) AS source_csv
    FROM positional_lines
)
SELECT unnest(source_csv), * EXCLUDE (source_csv, refresh_date, wh_loaded_at)
FROM (
    SELECT * FROM as_commissions(lines)
    UNION ALL BY NAME SELECT * FROM as_orders(lines)
    UNION ALL BY NAME SELECT * FROM as_daily_clicks(lines)
)
