-- Open order lines served from stock of 05, stock of ADC and purchase orders by promised week.
-- The latest week drawn on is found by counting every week whose pieces reach into the line.
WITH line AS (
  SELECT DISTINCT order_no, line_no, part_no, qty, entered_at FROM order_lines
  WHERE trim(status) IN ('2', '7') AND trim(warehouse) IN ('05', 'ADC') AND qty > 0),
queue AS (
  SELECT *, SUM(qty) OVER (PARTITION BY part_no ORDER BY entered_at, order_no, line_no) AS b FROM line),
source AS (
  SELECT part_no, CASE trim(warehouse) WHEN '05' THEN -2 ELSE -1 END AS rank,
         greatest(SUM(on_hand - reserved), 0) AS n
  FROM stock_levels WHERE trim(warehouse) IN ('05', 'ADC') GROUP BY 1, 2
  UNION ALL
  SELECT part_no, prom_week, SUM(order_qty) FROM po_lines
  WHERE is_open AND order_qty > 0 AND prom_week IS NOT NULL GROUP BY 1, 2),
supply AS (SELECT *, SUM(n) OVER (PARTITION BY part_no ORDER BY rank) AS e FROM source),
draw AS (
  SELECT order_no, line_no, rank, least(b, e) - greatest(b - qty, e - n) AS n
  FROM queue JOIN supply USING (part_no) WHERE least(b, e) > greatest(b - qty, e - n)),
total AS (
  SELECT order_no, line_no, SUM(n) AS n, MAX(rank) AS last, SUM(n) FILTER (rank = -2) AS a,
         SUM(n) FILTER (rank = -1) AS c, SUM(n) FILTER (rank >= 0) AS p
  FROM draw GROUP BY 1, 2)
SELECT order_no, line_no, part_no, qty, CAST(coalesce(a, 0) AS BIGINT) AS from_05,
       CAST(coalesce(c, 0) AS BIGINT) AS from_adc, CAST(coalesce(p, 0) AS BIGINT) AS from_po,
       CAST(qty - coalesce(n, 0) AS BIGINT) AS short_qty,
       CAST(CASE WHEN n = qty THEN greatest(last, 0) END AS INTEGER) AS ready_week
FROM line LEFT JOIN total USING (order_no, line_no)
