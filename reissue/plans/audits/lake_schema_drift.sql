WITH pairs AS (
    SELECT *, lag(object_key) OVER objects AS previous_key, lag(column_names) OVER objects AS old_names,
        lag(column_types) OVER objects AS old_types
    FROM data_objects
    WHERE column_names IS NOT NULL AND s3_run_ts IS NOT NULL
    WINDOW objects AS (PARTITION BY report_name ORDER BY s3_run_ts, object_key)
),
compared AS (
    SELECT *, list_position(old_names, column_name) AS old_place, list_position(column_names, column_name) AS new_place,
        old_types[old_place] AS old_type, column_types[new_place] AS new_type
    FROM (SELECT *, unnest(list_distinct(old_names || column_names)) AS column_name FROM pairs)
    WHERE previous_key IS NOT NULL
)
SELECT object_key, column_name, previous_key,
    CASE WHEN old_place IS NULL THEN 'added' WHEN new_place IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    old_type, new_type
FROM compared WHERE old_place IS NULL OR new_place IS NULL OR old_type IS DISTINCT FROM new_type
