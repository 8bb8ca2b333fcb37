SELECT source_kind, source_name, column_no, column_name,
    CASE
        WHEN column_name IS NULL OR NOT list_contains(allowed, column_name) THEN 'not_allowed'
        WHEN row_number() OVER (PARTITION BY source_kind, source_name, column_name ORDER BY column_no) > 1
            THEN 'repeated'
    END AS problem
FROM (
    SELECT *, generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS column_name
    FROM (
        SELECT 'csv' AS source_kind, file_name AS source_name, names, allowed
        FROM named_files JOIN file_headers USING (file_id)
        UNION ALL
        SELECT 'lake', object_key, column_names, allowed || ['s3_run_ts', 'wh_loaded_at'] FROM data_objects
    )
)
QUALIFY problem IS NOT NULL
