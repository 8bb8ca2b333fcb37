-- Payload lists under the columns of the commission history.
SELECT payload[1] AS category_name, payload[2] AS product_name, payload[3] AS product_asin, payload[4] AS seller,
    payload[5] AS associate_tracking_id, payload[6] AS date_shipped, payload[7] AS unit_price,
    payload[8] AS qty_shipped, payload[9] AS is_return, payload[10] AS revenue, payload[11] AS commission,
    payload[12] AS device_type, TIMESTAMPTZ '2025-09-05 12:00:00+00' AS wh_loaded_at, source_csv, refresh_date
FROM $1 WHERE report_name = 'Fee-Earnings'
