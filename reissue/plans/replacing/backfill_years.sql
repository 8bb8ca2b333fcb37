WITH RECURSIVE
loads AS (
    SELECT file_id, target_table, data_year FROM named_files
    WHERE file_name = data_year || '-' || report_name || '-2025-09-02.csv'
        AND file_id NOT IN (SELECT file_id FROM positional_lines WHERE is_faulty)
),
contents AS (
    SELECT file_id, list(struct_pack(refresh_date, event_year, n)) AS parts
    FROM (SELECT file_id, refresh_date, event_year, count(*) AS n FROM positional_lines GROUP BY ALL)
    GROUP BY file_id
),
starts AS (
    SELECT table_name AS target_table, list(struct_pack(refresh_date, event_year, n)) AS held
    FROM (
        SELECT table_name, refresh_date, year(as_event_date(event_text))::INTEGER AS event_year, count(*) AS n
        FROM referral_rows WHERE is_current GROUP BY ALL
    )
    GROUP BY table_name
),
steps AS (
    SELECT target_table, 2022 AS done_year, coalesce(held, []) AS held
    FROM known_reports LEFT JOIN starts USING (target_table)
    UNION ALL
    SELECT target_table, done_year + 1,
        CASE WHEN len([1 FOR p IN kept IF p.event_year = data_year]) = 0 THEN kept || coalesce(parts, []) ELSE kept END
    FROM (
        SELECT steps.*, data_year, parts,
            [p FOR p IN held IF (p.event_year = data_year AND p.refresh_date < DATE '2025-09-02') IS NOT TRUE] AS kept
        FROM steps
        LEFT JOIN loads ON loads.target_table = steps.target_table AND data_year = done_year + 1
        LEFT JOIN contents USING (file_id)
        WHERE done_year < 2025
    )
)
SELECT *, sum(num_rows) OVER (PARTITION BY stage, table_name)::BIGINT AS table_rows
FROM (
    SELECT if(done_year = 2022, 'before', 'after') AS stage, target_table[5:] AS table_name, event_year,
        whole_total(n) AS num_rows, max(refresh_date) AS latest_refresh_date
    FROM (SELECT target_table, done_year, unnest(held, recursive := true) FROM steps WHERE done_year IN (2022, 2025))
    GROUP BY ALL
)
