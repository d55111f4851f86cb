-- Weeks of demand (13 weeks up to 2024-06-12) covered by stock in 05 and ADC, per part and warehouse.
WITH ol AS (SELECT DISTINCT order_no, line_no, part_no, warehouse, qty, entered_at FROM order_lines),
d AS (
  SELECT part_no, trim(warehouse) AS wh, COUNT(*) AS demand_lines, SUM(COALESCE(qty, 0)) AS demand_qty
  FROM ol
  WHERE CAST(timezone('UTC', entered_at) AS DATE) BETWEEN DATE '2024-03-14' AND DATE '2024-06-12'
    AND trim(warehouse) IN ('05', 'ADC')
  GROUP BY 1, 2),
s AS (
  SELECT part_no, trim(warehouse) AS wh, on_hand - reserved AS avail, in_transit
  FROM stock_levels WHERE trim(warehouse) IN ('05', 'ADC'))
SELECT COALESCE(s.part_no, d.part_no) AS part_no, COALESCE(s.wh, d.wh) AS warehouse, s.avail, s.in_transit,
       CAST(COALESCE(d.demand_lines, 0) AS BIGINT) AS demand_lines,
       CAST(COALESCE(d.demand_qty, 0) AS BIGINT) AS demand_qty,
       COALESCE(d.demand_qty, 0) / CAST(13 AS DOUBLE) AS mean_weekly_qty,
       CASE WHEN COALESCE(d.demand_qty, 0) > 0
            THEN (COALESCE(s.avail, 0) + COALESCE(s.in_transit, 0)) / (d.demand_qty / CAST(13 AS DOUBLE)) END AS weeks_of_cover
FROM s FULL JOIN d ON s.part_no = d.part_no AND s.wh = d.wh
