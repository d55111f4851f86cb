-- Decision per suggestion line, written as nested branches per destination.
WITH s AS (
  SELECT seq, trim(supplier, ' ' || chr(9)) AS supplier, trim(air_supplier, ' ' || chr(9)) AS air,
         pn, sug_qty, backorders, avail, rns, unit_weight, trim(repl_code, ' ' || chr(9)) AS repl
  FROM replen_suggestions),
d AS (
  SELECT s.*, COUNT(*) OVER (PARTITION BY supplier, pn) AS n_same,
         CAST(sug_qty AS DECIMAL(38, 3)) * unit_weight AS w,
         CASE WHEN supplier IN ('9577S', '9588S') THEN 'SA' WHEN supplier IN ('50888', '50888PRO') THEN 'UK' END AS dest
  FROM s),
r AS (
  SELECT seq, supplier, pn,
    CASE
      WHEN dest IS NULL THEN 'no_route'
      WHEN n_same > 1 THEN 'duplicate'
      WHEN avail IS NULL OR rns IS NULL THEN 'no_data'
      WHEN repl IN ('11', '12', '21', '22') THEN 'replaced'
      WHEN CAST(sug_qty AS DOUBLE) / (avail + rns + 0.01) >= 0.151 THEN 'low_stock'
      WHEN sug_qty IS NULL OR backorders IS NULL OR unit_weight IS NULL THEN 'invalid_input'
      WHEN dest = 'SA' THEN
        CASE
          WHEN w <= (CASE WHEN backorders > 0 THEN 5.0 ELSE 1.5 END)
               AND (air IS NULL OR air NOT IN ('9577A', '9588A')) THEN 'needs_air_supplier'
          WHEN w <= (CASE WHEN backorders > 0 THEN 5.0 ELSE 1.5 END) AND unit_weight > 0 THEN 'air'
          WHEN w > (CASE WHEN backorders > 0 THEN 5.0 ELSE 1.5 END) OR unit_weight = 0 THEN 'surface'
          ELSE 'undecided'
        END
      ELSE
        CASE
          WHEN backorders <= 0 THEN 'surface'
          WHEN w <= 10.0 AND (air IS NULL OR air <> '50888DS') THEN 'needs_air_supplier'
          WHEN w <= 10.0 AND unit_weight > 0 THEN 'air'
          WHEN w > 10.0 OR unit_weight = 0 THEN 'surface'
          ELSE 'undecided'
        END
    END AS reason, dest
  FROM d)
SELECT seq, supplier, pn, reason,
       CASE WHEN reason IN ('replaced', 'needs_air_supplier') THEN 'erase'
            WHEN reason IN ('air', 'surface') THEN 'ship' ELSE 'hold' END AS action,
       CASE WHEN reason = 'air' THEN 'air' WHEN reason = 'surface' AND dest = 'SA' THEN 'boat'
            WHEN reason = 'surface' THEN 'truck' END AS mode
FROM r
