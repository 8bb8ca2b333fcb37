WITH loads AS (SELECT DISTINCT table_name, version_time, wh_loaded_at FROM loaded_rows),
checks AS (
    SELECT day::DATE AS check_date, midnight_of(day) + INTERVAL 12 HOURS AS checked_at
    FROM generate_series(DATE '2023-08-23', DATE '2025-09-05', INTERVAL 1 DAY) AS days(day)
)
SELECT table_name, check_date, max(version_time) FILTER (wh_loaded_at <= checked_at) AS newest_version,
    CASE
        WHEN epoch(checked_at) - epoch(newest_version) <= warn_days * 86400 THEN 'pass'
        WHEN epoch(checked_at) - epoch(newest_version) <= error_days * 86400 THEN 'warn'
        ELSE 'error'
    END AS status
FROM loads JOIN freshness_limits USING (table_name) JOIN checks ON (wh_loaded_at AT TIME ZONE 'UTC')::DATE <= check_date
GROUP BY table_name, check_date, checked_at, warn_days, error_days
