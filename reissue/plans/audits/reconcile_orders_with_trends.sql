WITH ordered AS (
    SELECT order_date AS event_date, whole_total(qty_ordered) AS items FROM staged_orders(raw_orders) GROUP BY ALL
),
trends AS (
    SELECT snapshot_date AS event_date, whole_total(qty_ordered_all) AS items,
        whole_total(qty_ordered_amz) + whole_total(qty_ordered_other) AS by_seller
    FROM staged_daily_clicks(raw_daily_clicks) GROUP BY ALL
)
SELECT event_date, coalesce(ordered.items, 0) AS order_items, coalesce(trends.items, 0) AS trend_items,
    coalesce(by_seller, 0) AS trend_items_by_seller,
    CASE WHEN by_seller IS NULL THEN 'no_trend_rows' WHEN trend_items <> by_seller THEN 'trend_inconsistent'
        WHEN order_items <> trend_items THEN 'differs' ELSE 'match' END AS status
FROM ordered FULL JOIN trends USING (event_date)
WHERE event_date IS NOT NULL
