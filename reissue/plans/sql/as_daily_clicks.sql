-- Payload lists under the columns of the link traffic history.
SELECT payload[1] AS snapshot_date, payload[2] AS daily_clicks, payload[3] AS qty_ordered_amz,
    payload[4] AS qty_ordered_other, payload[5] AS qty_ordered_all, payload[6] AS conversion_rate_pct,
    TIMESTAMPTZ '2025-09-05 12:00:00+00' AS wh_loaded_at, source_csv, refresh_date
FROM $1 WHERE report_name = 'Fee-DailyTrends'
