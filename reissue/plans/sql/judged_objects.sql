-- The first fault of each data object.
SELECT *, coalesce(stored_rows, 0) AS row_count,
    CASE
        WHEN column_names IS NULL THEN 'unreadable'
        WHEN len(list_intersect(column_names, allowed || ['s3_run_ts', 'wh_loaded_at'])) < len(column_names)
            THEN 'bad_columns'
        WHEN widths <> [len(column_names)] THEN 'bad_row'
    END AS fault
FROM data_objects
LEFT JOIN (
    SELECT object_id, count(*) AS stored_rows, list(DISTINCT len(cells)) AS widths FROM lake_rows GROUP BY object_id
) USING (object_id)
