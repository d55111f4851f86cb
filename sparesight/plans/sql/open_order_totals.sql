-- Open order lines and quantity per customer group, part and warehouse.
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines),
members AS (SELECT DISTINCT group_name, trim(customer_id) AS cust FROM customer_groups)
SELECT m.group_name, ol.part_no, trim(ol.warehouse) AS warehouse, COUNT(*) AS lines,
       CAST(SUM(ol.qty) AS BIGINT) AS ordered_qty
FROM ol JOIN members m ON m.cust = trim(ol.customer_id)
WHERE trim(ol.status) IN ('2', '7') AND trim(ol.warehouse) IN ('05', 'ADC')
GROUP BY 1, 2, 3
