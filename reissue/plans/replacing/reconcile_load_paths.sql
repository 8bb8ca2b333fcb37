WITH grown AS (
    SELECT report_name, source_csv, refresh_date, payload
    FROM referral_rows JOIN known_reports ON table_name = target_table
    UNION ALL
    SELECT report_name, source_csv, refresh_date, payload FROM appended_lines
),
appended AS (
    SELECT report_name, [nullif(field, '') FOR field IN payload] AS payload FROM grown
    QUALIFY rank() OVER (
        PARTITION BY report_name, split_part(source_csv, '-', 1) ORDER BY refresh_date DESC, source_csv
    ) = 1
),
replaced AS (SELECT report_name, payload FROM replaced_lines),
tagged AS (
    SELECT *, 'append' AS tag FROM appended
    UNION ALL SELECT *, 'replace' FROM replaced
    UNION ALL SELECT *, 'only_append' FROM (SELECT * FROM appended EXCEPT ALL SELECT * FROM replaced)
    UNION ALL SELECT *, 'only_replace' FROM (SELECT * FROM replaced EXCEPT ALL SELECT * FROM appended)
)
SELECT report_name, year(as_event_date(payload[date_place]))::INTEGER AS event_year,
    count(*) FILTER (tag = 'append') AS append_rows, count(*) FILTER (tag = 'replace') AS replace_rows,
    count(*) FILTER (tag = 'only_append') AS only_append, count(*) FILTER (tag = 'only_replace') AS only_replace
FROM tagged JOIN known_reports USING (report_name)
GROUP BY ALL
