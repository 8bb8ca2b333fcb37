-- The lines that the year-replaced tables hold in the end.
SELECT positional_lines.*
FROM positional_lines
JOIN (
    SELECT unnest(held, recursive := true)
    FROM (SELECT arg_max(held, load_no) AS held FROM replacement_steps GROUP BY report_name)
) AS held
    ON held.file_id = positional_lines.file_id AND held.event_year IS NOT DISTINCT FROM positional_lines.event_year
