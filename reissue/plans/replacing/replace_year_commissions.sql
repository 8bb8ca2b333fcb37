SELECT * RENAME (wh_loaded_at AS etl_loaded_at) FROM as_commissions(replaced_lines)
