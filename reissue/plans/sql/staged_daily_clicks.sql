-- The current link traffic rows in which typing loses no value.
SELECT * EXCLUDE (texts) FROM (
    SELECT * REPLACE (
            as_event_date(snapshot_date) AS snapshot_date, as_integer(daily_clicks) AS daily_clicks,
            as_integer(qty_ordered_amz) AS qty_ordered_amz, as_integer(qty_ordered_other) AS qty_ordered_other,
            as_integer(qty_ordered_all) AS qty_ordered_all, as_amount(conversion_rate_pct) AS conversion_rate_pct
        ),
        list_count([snapshot_date, daily_clicks, qty_ordered_amz, qty_ordered_other, qty_ordered_all,
            conversion_rate_pct]) AS texts
    FROM current_without_blanks($1)
)
WHERE texts = list_count([year(snapshot_date), daily_clicks, qty_ordered_amz, qty_ordered_other, qty_ordered_all,
    conversion_rate_pct::DOUBLE])
