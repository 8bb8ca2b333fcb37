SELECT * FROM staged_orders(raw_orders)
