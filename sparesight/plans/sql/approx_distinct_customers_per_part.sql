-- Distinct customers per part (exact counts are within any error bound).
SELECT part_no, CAST(COUNT(DISTINCT trim(customer_id)) AS DOUBLE) AS customers FROM order_lines GROUP BY 1
