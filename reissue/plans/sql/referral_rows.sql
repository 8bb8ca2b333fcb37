-- The rows of the three referral histories in one shape.
SELECT *,
    rank() OVER (PARTITION BY table_name, split_part(source_csv, '-', 1) ORDER BY refresh_date DESC, source_csv) = 1
        AS is_current
FROM (
    SELECT 'raw_commissions' AS table_name, date_shipped AS event_text, wh_loaded_at, source_csv, refresh_date,
        [category_name, product_name, product_asin, seller, associate_tracking_id, date_shipped, unit_price,
            qty_shipped, is_return, revenue, commission, device_type] AS payload
    FROM raw_commissions
    UNION ALL
    SELECT 'raw_orders', order_date, wh_loaded_at, source_csv, refresh_date,
        [category_name, product_name, product_asin, order_date, qty_ordered, unit_price, link_type,
            associate_tracking_id, indirect_sale, device_type]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_daily_clicks', snapshot_date, wh_loaded_at, source_csv, refresh_date,
        [snapshot_date, daily_clicks, qty_ordered_amz, qty_ordered_other, qty_ordered_all, conversion_rate_pct]
    FROM raw_daily_clicks
)
