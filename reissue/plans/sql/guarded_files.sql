-- Whether each file is valid for the guarded load, and whether it wins its year.
SELECT *,
    is_valid AND row_number() OVER (
        PARTITION BY report_name, data_year, is_valid ORDER BY refresh_date DESC, arrived_at, file_name
    ) = 1 AS has_won
FROM (
    SELECT named_files.*, coalesce(n, 0) AS n, coalesce(strays, 0) = 0 AS is_valid
    FROM named_files
    LEFT JOIN (
        SELECT file_id, count(*) AS n, count(*) FILTER (is_faulty OR event_year IS DISTINCT FROM data_year) AS strays
        FROM positional_lines GROUP BY file_id
    ) USING (file_id)
)
