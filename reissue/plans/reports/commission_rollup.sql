SELECT (3 - grouping(event_year) - grouping(associate_tracking_id) - grouping(category_name))::INTEGER AS depth,
    event_year, associate_tracking_id, category_name, count(*) AS row_count,
    whole_total(qty_shipped) AS items_shipped, whole_total(is_return) AS items_returned,
    money_total(revenue) AS revenue, money_total(commission) AS net_commission,
    money_total(if(commission < 0, commission, 0)) AS reversed_commission,
    items_returned / nullif(items_shipped, 0) AS return_rate
FROM (SELECT *, year(date_shipped)::INTEGER AS event_year FROM staged_commissions(raw_commissions))
GROUP BY ROLLUP (event_year, associate_tracking_id, category_name)
HAVING row_count > 0
