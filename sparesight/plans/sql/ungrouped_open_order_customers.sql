-- Customers with open report-warehouse lines who belong to no group.
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines)
SELECT trim(customer_id) AS customer_id, COUNT(*) AS lines, CAST(SUM(qty) AS BIGINT) AS ordered_qty,
       COUNT(DISTINCT part_no) AS parts
FROM ol
WHERE trim(status) IN ('2', '7') AND trim(warehouse) IN ('05', 'ADC')
  AND trim(customer_id) NOT IN (SELECT trim(customer_id) FROM customer_groups)
GROUP BY 1
