SELECT * RENAME (wh_loaded_at AS etl_loaded_at) FROM as_daily_clicks(replaced_lines)
