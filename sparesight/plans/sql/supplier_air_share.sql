-- Shipped weight by air and by surface per supplier.
WITH d AS (SELECT * FROM {{replenishment_decisions}} x),
w AS (SELECT d.supplier, d.mode, s.unit_weight * s.sug_qty AS wt FROM d JOIN replen_suggestions s ON s.seq = d.seq
      WHERE d.action = 'ship'),
g AS (SELECT supplier, COUNT(*) AS shipped_lines,
             coalesce(SUM(wt) FILTER (WHERE mode = 'air'), 0) AS air,
             coalesce(SUM(wt) FILTER (WHERE mode IN ('boat', 'truck')), 0) AS surface FROM w GROUP BY 1)
SELECT supplier, CASE WHEN supplier IN ('9577S', '9588S') THEN 'South Africa' ELSE 'UK' END AS destination,
       shipped_lines, CAST(air AS DOUBLE) AS air_weight, CAST(surface AS DOUBLE) AS surface_weight,
       CASE WHEN air + surface <> 0 THEN CAST(air AS DOUBLE) / CAST(air + surface AS DOUBLE) END AS air_share
FROM g
