WITH RECURSIVE
listings AS (
    SELECT DISTINCT product_asin, nullif(trim(product_name, ' '), '') AS name
    FROM (SELECT * FROM raw_commissions UNION ALL BY NAME SELECT * FROM raw_orders)
    WHERE product_asin <> ''
),
reachable AS (
    SELECT product_asin, product_asin AS reached FROM listings
    UNION
    SELECT reachable.product_asin, namesake.product_asin
    FROM reachable JOIN listings ON listings.product_asin = reached JOIN listings AS namesake USING (name)
)
SELECT product_asin, min(reached) AS group_asin, count(*) AS group_size FROM reachable GROUP BY product_asin
