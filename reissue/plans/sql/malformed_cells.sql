-- Every value that strict typing refuses.
SELECT *, payload[place] AS bad_value
FROM (SELECT *, row_number() OVER () AS row_id FROM loaded_rows) JOIN payload_columns USING (table_name)
WHERE (bad_value <> '' OR bad_value = '' AND table_name IN ('raw_daily_video', 'raw_video_device'))
    AND CASE
        WHEN column_name = 'day' THEN as_day(bad_value) IS NULL
        WHEN column_name IN ('date_shipped', 'order_date', 'snapshot_date') THEN as_event_date(bad_value) IS NULL
        WHEN column_name IN ('estimated_revenue', 'unit_price', 'revenue', 'commission', 'conversion_rate_pct')
            THEN as_amount(bad_value) IS NULL
        WHEN column_name IN (
            'dislikes', 'engaged_views', 'estimated_minutes_watched', 'likes', 'shares', 'subscribers_gained',
            'subscribers_lost', 'views', 'qty_shipped', 'is_return', 'qty_ordered', 'indirect_sale', 'daily_clicks',
            'qty_ordered_amz', 'qty_ordered_other', 'qty_ordered_all'
        ) THEN as_integer(bad_value) IS NULL
    END
