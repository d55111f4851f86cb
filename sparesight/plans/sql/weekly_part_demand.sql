-- Lines and quantity per part and ISO week of entry (UTC).
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines),
d AS (SELECT part_no, qty, CAST(timezone('UTC', entered_at) AS DATE) AS day FROM ol)
SELECT part_no, CAST((isoyear(day) % 100) * 100 + week(day) AS INTEGER) AS week, COUNT(*) AS lines,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM d GROUP BY 1, 2
