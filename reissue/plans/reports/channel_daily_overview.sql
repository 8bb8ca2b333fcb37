SELECT *, (ad_revenue_usd + commission_usd)::DECIMAL(20, 2) AS total_income_usd,
    100 * items_ordered / nullif(link_clicks, 0) AS conversion_pct
FROM (
    SELECT coalesce(activity_date, date_shipped, order_date, snapshot_date) AS activity_date,
        whole_total(views) AS views, whole_total(daily_clicks) AS link_clicks,
        whole_total(qty_ordered) AS items_ordered,
        money_total(ad_revenue_usd) AS ad_revenue_usd, money_total(commission) AS commission_usd
    FROM (
        SELECT * FROM staged_daily_video(raw_daily_video)
        UNION ALL BY NAME SELECT * FROM staged_commissions(raw_commissions)
        UNION ALL BY NAME SELECT * FROM staged_orders(raw_orders)
        UNION ALL BY NAME SELECT * FROM staged_daily_clicks(raw_daily_clicks)
    )
    GROUP BY 1
)
WHERE activity_date IS NOT NULL
