WITH sales AS (
    SELECT month_of(date_shipped) AS event_month, product_asin, money_total(commission)::DOUBLE AS commission
    FROM staged_commissions(raw_commissions) WHERE date_shipped IS NOT NULL GROUP BY ALL
),
claims AS (
    SELECT month_of(activity_date) AS event_month, video_id, product_asin, sum(views) AS watched
    FROM video_days JOIN (SELECT DISTINCT video_id, product_asin FROM video_list) USING (video_id)
    GROUP BY ALL HAVING watched > 0
)
SELECT event_month, video_id, count(*) AS products, sum(commission * share) AS attributed_commission
FROM (
    SELECT *, coalesce(watched / sum(watched) OVER (PARTITION BY event_month, product_asin), 1) AS share
    FROM sales LEFT JOIN claims USING (event_month, product_asin)
)
GROUP BY event_month, video_id
