WITH stored AS (
    SELECT table_name, year(as_event_date(event_text)) AS event_year, refresh_date AS stored_refresh
    FROM referral_rows WHERE is_current
)
SELECT file_name, report_name, coalesce(max(stored_refresh), DATE '1900-01-01') AS high_water_mark,
    count(*) FILTER (stored_refresh < refresh_date) AS stale_rows,
    refresh_date > greatest(high_water_mark, DATE '1900-01-01') AS admitted
FROM named_files LEFT JOIN stored ON table_name = target_table AND event_year = data_year
GROUP BY file_name, report_name, refresh_date
