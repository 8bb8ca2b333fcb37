-- Each report's history, its allowed names in payload order, and the place of its event date among them.
SELECT * FROM (VALUES
    ('report-timebased', 'raw_daily_video', ['comments', 'day', 'dislikes', 'engagedViews', 'estimatedMinutesWatched',
        'estimatedRevenue', 'likes', 'shares', 'subscribersGained', 'subscribersLost', 'video_id', 'views'], NULL),
    ('report-devicetype', 'raw_video_device',
        ['day', 'deviceType', 'engagedViews', 'estimatedMinutesWatched', 'video_id', 'views'], NULL),
    ('Fee-Earnings', 'raw_commissions', ['Category', 'Name', 'ASIN', 'Seller', 'Tracking ID', 'Date Shipped',
        'Price($)', 'Items Shipped', 'Returns', 'Revenue($)', 'Ad Fees($)', 'Device Type Group'], 6),
    ('Fee-Orders', 'raw_orders', ['Category', 'Name', 'ASIN', 'Date', 'Qty', 'Price($)', 'Link Type', 'Tag',
        'Indirect Sales', 'Device Type Group'], 4),
    ('Fee-DailyTrends', 'raw_daily_clicks', ['Date', 'Clicks', 'Items Ordered (Amazon)', 'Items Ordered (3rd Party)',
        'Total Items Ordered', 'Conversion'], 1)
) AS listed(report_name, target_table, allowed, date_place)
