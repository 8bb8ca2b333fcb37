SELECT parsed_files.file_name, parsed_files.reject_reason,
    named_files.report_name, target_table, named_files.data_year, named_files.refresh_date
FROM parsed_files LEFT JOIN named_files USING (file_id)
