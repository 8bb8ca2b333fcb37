-- Payload lists under the columns of the order history.
SELECT payload[1] AS category_name, payload[2] AS product_name, payload[3] AS product_asin, payload[4] AS order_date,
    payload[5] AS qty_ordered, payload[6] AS unit_price, payload[7] AS link_type, payload[8] AS associate_tracking_id,
    payload[9] AS indirect_sale, payload[10] AS device_type,
    TIMESTAMPTZ '2025-09-05 12:00:00+00' AS wh_loaded_at, source_csv, refresh_date
FROM $1 WHERE report_name = 'Fee-Orders'
