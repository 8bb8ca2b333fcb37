-- The current commission rows in which typing loses no value.
SELECT * EXCLUDE (texts) FROM (
    SELECT * REPLACE (
            as_event_date(date_shipped) AS date_shipped, as_amount(unit_price) AS unit_price,
            as_integer(qty_shipped) AS qty_shipped, as_integer(is_return) AS is_return,
            as_amount(revenue) AS revenue, as_amount(commission) AS commission
        ),
        list_count([date_shipped, unit_price, qty_shipped, is_return, revenue, commission]) AS texts
    FROM current_without_blanks($1)
)
WHERE texts = list_count([year(date_shipped), unit_price::DOUBLE, qty_shipped, is_return, revenue, commission])
