-- Parts taking at least one percent of all distinct order lines.
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines),
c AS (SELECT part_no, COUNT(*) AS n FROM ol GROUP BY 1)
SELECT part_no, n / (SELECT SUM(n) FROM c) AS share FROM c WHERE n >= 0.01 * (SELECT SUM(n) FROM c)
