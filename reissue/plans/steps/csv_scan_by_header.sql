SELECT report_name, source_csv, refresh_date, * EXCLUDE (report_name, source_csv, refresh_date, wh_loaded_at)
FROM (
    SELECT 'Fee-Earnings' AS report_name, * FROM as_commissions(sound_lines)
    UNION ALL BY NAME SELECT 'Fee-Orders' AS report_name, * FROM as_orders(sound_lines)
    UNION ALL BY NAME SELECT 'Fee-DailyTrends' AS report_name, * FROM as_daily_clicks(sound_lines)
)
