-- Problems of each suggestion line.
WITH s AS (SELECT seq, trim(supplier, ' ' || chr(9)) AS supplier, trim(air_supplier, ' ' || chr(9)) AS air,
                  pn, sug_qty, backorders, avail, rns, unit_weight FROM replen_suggestions),
x AS (SELECT s.*, supplier IN ('9577S', '9588S', '50888', '50888PRO') AS routed,
             CASE WHEN supplier IN ('9577S', '9588S') THEN coalesce(air IN ('9577A', '9588A'), false)
                  ELSE coalesce(air = '50888DS', false) END AS air_ok,
             CAST(pn AS VARCHAR) IN (SELECT part_no FROM part_master) AS known
      FROM s)
SELECT seq, 'no_route' AS issue FROM x WHERE NOT routed
UNION ALL SELECT seq, 'unknown_part' FROM x WHERE NOT known
UNION ALL SELECT seq, 'missing_stock' FROM x WHERE avail IS NULL OR rns IS NULL
UNION ALL SELECT seq, 'missing_qty' FROM x WHERE sug_qty IS NULL
UNION ALL SELECT seq, 'missing_backorders' FROM x WHERE backorders IS NULL
UNION ALL SELECT seq, 'missing_weight' FROM x WHERE unit_weight IS NULL
UNION ALL SELECT seq, 'negative_weight' FROM x WHERE unit_weight < 0
UNION ALL SELECT seq, 'invalid_air_supplier' FROM x WHERE routed AND NOT air_ok
