SELECT file_name, report_name, load_no::INTEGER AS load_no, action,
    earlier_rows - kept_rows AS rows_deleted, table_rows - kept_rows AS rows_inserted, table_rows
FROM (
    SELECT *,
        coalesce(list_sum([p.n FOR p IN earlier]), 0)::BIGINT AS earlier_rows,
        coalesce(list_sum([p.n FOR p IN kept]), 0)::BIGINT AS kept_rows,
        coalesce(list_sum([p.n FOR p IN held]), 0)::BIGINT AS table_rows
    FROM replacement_steps
)
