WITH order_days AS (SELECT DISTINCT product_asin, associate_tracking_id, order_date FROM staged_orders(raw_orders))
SELECT ship_month, lag_days, count(*) AS shipments, whole_total(qty_shipped) AS items_shipped
FROM (
    SELECT month_of(date_shipped) AS ship_month, qty_shipped,
        (
            SELECT min(date_shipped - order_date)::INTEGER FROM order_days
            WHERE product_asin = shipped.product_asin AND associate_tracking_id = shipped.associate_tracking_id
                AND date_shipped - order_date BETWEEN 0 AND 30
        ) AS lag_days
    FROM staged_commissions(raw_commissions) AS shipped
    WHERE date_shipped IS NOT NULL AND qty_shipped > 0
)
GROUP BY ship_month, lag_days
