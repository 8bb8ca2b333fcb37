WITH
grown_commissions AS (SELECT * FROM raw_commissions UNION ALL BY NAME SELECT * FROM as_commissions(appended_lines)),
grown_orders AS (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM as_orders(appended_lines)),
grown_clicks AS (SELECT * FROM raw_daily_clicks UNION ALL BY NAME SELECT * FROM as_daily_clicks(appended_lines))
SELECT month_of(coalesce(date_shipped, order_date, snapshot_date)) AS event_month,
    whole_total(daily_clicks) AS link_clicks, whole_total(qty_ordered) AS items_ordered,
    whole_total(qty_shipped) AS items_shipped, whole_total(is_return) AS items_returned,
    money_total(revenue) AS revenue, money_total(commission) AS commission
FROM (
    SELECT * FROM staged_commissions(grown_commissions)
    UNION ALL BY NAME SELECT * FROM staged_orders(grown_orders)
    UNION ALL BY NAME SELECT * FROM staged_daily_clicks(grown_clicks)
)
GROUP BY event_month
