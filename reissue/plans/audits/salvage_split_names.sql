SELECT *,
    as_event_date(order_date) IS NOT NULL AND as_integer(qty_ordered) IS NOT NULL AND as_amount(unit_price) IS NOT NULL
        AS plausible
FROM (
    SELECT file_name, line_no, fields[1] AS category_name, array_to_string(fields[2:-9], ',') AS product_name,
        fields[-8] AS product_asin, fields[-7] AS order_date, fields[-6] AS qty_ordered, fields[-5] AS unit_price,
        fields[-4] AS link_type, fields[-3] AS associate_tracking_id, fields[-2] AS indirect_sale,
        fields[-1] AS device_type
    FROM data_lines WHERE report_name = 'Fee-Orders' AND names = allowed AND len(fields) > 10
)
