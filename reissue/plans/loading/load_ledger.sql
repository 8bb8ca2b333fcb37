WITH batches AS (
    SELECT table_name, batch, count(*) AS row_count, max(version_time) AS version_time,
        min(wh_loaded_at) AS first_loaded_at, max(wh_loaded_at) AS last_loaded_at
    FROM loaded_rows GROUP BY table_name, batch
)
SELECT *,
    EXISTS (
        SELECT 1 FROM batches AS other
        WHERE other.table_name = batches.table_name
            AND other.version_time > batches.version_time AND other.first_loaded_at < batches.first_loaded_at
    ) AS is_late
FROM batches
