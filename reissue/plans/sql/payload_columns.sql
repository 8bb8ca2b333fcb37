-- Each history's payload columns, in order.
SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
FROM (VALUES
    ('raw_daily_video', ['comments', 'day', 'dislikes', 'engaged_views', 'estimated_minutes_watched',
        'estimated_revenue', 'likes', 'shares', 'subscribers_gained', 'subscribers_lost', 'video_id', 'views']),
    ('raw_video_device', ['day', 'device_type', 'engaged_views', 'estimated_minutes_watched', 'video_id', 'views']),
    ('raw_commissions', ['category_name', 'product_name', 'product_asin', 'seller', 'associate_tracking_id',
        'date_shipped', 'unit_price', 'qty_shipped', 'is_return', 'revenue', 'commission', 'device_type']),
    ('raw_orders', ['category_name', 'product_name', 'product_asin', 'order_date', 'qty_ordered', 'unit_price',
        'link_type', 'associate_tracking_id', 'indirect_sale', 'device_type']),
    ('raw_daily_clicks', ['snapshot_date', 'daily_clicks', 'qty_ordered_amz', 'qty_ordered_other', 'qty_ordered_all',
        'conversion_rate_pct'])
) AS listed(table_name, names)
