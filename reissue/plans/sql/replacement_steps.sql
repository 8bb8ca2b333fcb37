-- Carries the table from file to file, as a list of row counts per file and event year.
WITH RECURSIVE
year_counts AS (
    SELECT file_id, refresh_date, event_year, count(*) AS n, bool_or(is_faulty) AS is_faulty
    FROM positional_lines GROUP BY ALL
),
contents AS (
    SELECT file_id, bool_or(is_faulty) AS is_faulty,
        list(struct_pack(file_id, refresh_date, event_year, n)) AS parts
    FROM year_counts GROUP BY file_id
),
loads AS (
    SELECT file_name, report_name, data_year, refresh_date, coalesce(is_faulty, false) AS is_faulty,
        coalesce(parts, []) AS parts,
        row_number() OVER (PARTITION BY report_name ORDER BY arrived_at, file_name) AS load_no
    FROM named_files LEFT JOIN contents USING (file_id)
),
steps AS (
    SELECT report_name, 0::BIGINT AS load_no, '' AS file_name, '' AS action,
        parts[1:0] AS earlier, parts[1:0] AS kept, parts[1:0] AS held
    FROM loads WHERE load_no = 1
    UNION ALL
    SELECT report_name, load_no, file_name, action, earlier, kept,
        CASE WHEN action = 'applied' THEN kept || parts ELSE kept END
    FROM (
        SELECT *,
            CASE
                WHEN is_faulty THEN 'skipped'
                WHEN refresh_date > DATE '1900-01-01' AND len([1 FOR p IN kept IF p.event_year = data_year]) = 0
                    THEN 'applied'
                ELSE 'refused'
            END AS action
        FROM (
            SELECT loads.*, held AS earlier,
                [p FOR p IN held
                    IF is_faulty OR p.event_year IS DISTINCT FROM data_year OR p.refresh_date >= loads.refresh_date
                ] AS kept
            FROM steps JOIN loads ON loads.report_name = steps.report_name AND loads.load_no = steps.load_no + 1
        )
    )
)
SELECT * FROM steps WHERE load_no > 0
