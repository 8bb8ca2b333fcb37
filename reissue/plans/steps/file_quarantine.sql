SELECT file_name, report_name, line_count AS data_lines, fault FROM judged_files
