-- Open order lines per part, warehouse and age bucket on 2024-06-12.
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines),
a AS (SELECT part_no, trim(warehouse) AS warehouse, qty, entered_at,
             DATE '2024-06-12' - CAST(timezone('UTC', entered_at) AS DATE) AS age
      FROM ol WHERE trim(status) IN ('2', '7'))
SELECT part_no, warehouse,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       COUNT(*) AS lines, CAST(SUM(qty) AS BIGINT) AS qty, min(entered_at) AS oldest_entered_at
FROM a WHERE age >= 0 GROUP BY 1, 2, 3
