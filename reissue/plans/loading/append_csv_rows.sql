SELECT * FROM as_commissions(appended_lines)
