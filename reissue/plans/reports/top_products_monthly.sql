SELECT event_month,
    row_number() OVER (PARTITION BY event_month ORDER BY net_commission DESC, product_asin)::INTEGER AS place,
    * EXCLUDE (event_month)
FROM (
    SELECT month_of(date_shipped) AS event_month, product_asin, min(product_name) AS product_name,
        whole_total(qty_shipped) AS items_shipped, money_total(commission) AS net_commission
    FROM staged_commissions(raw_commissions) WHERE date_shipped IS NOT NULL AND product_asin IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
