SELECT table_name, max(version_time) AS newest_version,
    (epoch(TIMESTAMPTZ '2025-09-05 12:00:00+00') - floor(epoch(newest_version)))::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= warn_days * 86400 THEN 'pass' WHEN age_seconds <= error_days * 86400 THEN 'warn'
        ELSE 'error' END AS status
FROM freshness_limits LEFT JOIN loaded_rows USING (table_name)
GROUP BY table_name, warn_days, error_days
