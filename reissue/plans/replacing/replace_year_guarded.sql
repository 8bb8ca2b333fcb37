SELECT report_name, data_year,
    max(file_name) FILTER (has_won) AS source_csv, max(refresh_date) FILTER (has_won) AS refresh_date,
    whole_total(if(has_won, n, 0)) AS num_rows, count(*) FILTER (NOT is_valid) AS files_rejected,
    count(*) FILTER (is_valid AND NOT has_won) AS files_superseded
FROM guarded_files GROUP BY report_name, data_year
