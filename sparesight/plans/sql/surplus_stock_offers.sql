-- Stock of warehouse 05 shared out by demand, in 128-bit whole numbers.
WITH o AS (SELECT DISTINCT order_no, line_no, part_no, trim(customer_id) AS cust, qty FROM order_lines WHERE qty > 0),
g AS (SELECT DISTINCT group_name, trim(customer_id) AS cust FROM customer_groups),
d AS (SELECT part_no, group_name, SUM(qty) AS demand FROM o JOIN g USING (cust) GROUP BY ALL),
a AS (SELECT DISTINCT part_no, on_hand - reserved AS avail FROM stock_levels WHERE trim(warehouse) = '05'),
s AS (SELECT part_no FROM part_sourcing WHERE trim(scope) = '****' AND trim(priority) = '1'
      AND trim(supplier_id) IN ('31000', '31137', '31274', '31411', '31548', '31685')),
x AS (SELECT d.*, avail, SUM(demand) OVER (PARTITION BY part_no) AS total
      FROM d JOIN a USING (part_no) WHERE avail > 0 AND part_no IN (FROM s) AND part_no IN (SELECT part_no FROM part_master)),
r AS (SELECT *, (avail * demand) // total AS share, (avail * demand) % total AS rest FROM x)
SELECT part_no, group_name, avail AS avail_05, CAST(demand AS BIGINT) AS demand,
       CAST(share + CASE WHEN row_number() OVER (PARTITION BY part_no ORDER BY rest DESC, group_name)
                              <= avail - SUM(share) OVER (PARTITION BY part_no) THEN 1 ELSE 0 END AS BIGINT) AS offer_qty
FROM r
