-- The current order rows in which typing loses no value.
SELECT * EXCLUDE (texts) FROM (
    SELECT * REPLACE (
            as_event_date(order_date) AS order_date, as_integer(qty_ordered) AS qty_ordered,
            as_amount(unit_price) AS unit_price, as_integer(indirect_sale) AS indirect_sale
        ),
        list_count([order_date, qty_ordered, unit_price, indirect_sale]) AS texts
    FROM current_without_blanks($1)
)
WHERE texts = list_count([year(order_date), qty_ordered, unit_price::DOUBLE, indirect_sale])
