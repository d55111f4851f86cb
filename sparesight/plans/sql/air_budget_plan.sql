-- Air freight lines within half their destination's weight, by one running sum per destination.
WITH d AS (SELECT seq, supplier AS code FROM {{replenishment_decisions}} x WHERE mode = 'air'),
w AS (SELECT d.seq, CASE WHEN d.code LIKE '95%' THEN 'South Africa' ELSE 'UK' END AS destination, s.backorders,
             greatest(s.unit_weight * s.sug_qty, 0) AS line_weight
      FROM d JOIN replen_suggestions s USING (seq)),
u AS (SELECT *, SUM(line_weight) OVER (PARTITION BY destination ORDER BY backorders DESC, seq ROWS UNBOUNDED PRECEDING) AS used,
             SUM(line_weight) OVER (PARTITION BY destination) AS total FROM w)
SELECT seq, destination, backorders, CAST(line_weight AS DOUBLE) AS line_weight, CAST(used AS DOUBLE) AS used_weight,
       CASE WHEN 2 * used <= total THEN 'air' WHEN destination = 'UK' THEN 'truck' ELSE 'boat' END AS mode
FROM u
