SELECT * EXCLUDE (wh_loaded_at) FROM as_orders(appended_lines)
