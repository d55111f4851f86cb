-- Issues of each part of the part master.
WITH prim AS (SELECT part_no, min(trim(supplier_id)) AS sid FROM part_sourcing
              WHERE trim(scope) = '****' AND trim(priority) = '1' GROUP BY part_no),
base AS (SELECT p.part_no, p.description, prim.sid,
                EXISTS (SELECT 1 FROM supplier_master s WHERE trim(s.supplier_id) = prim.sid) AS known,
                EXISTS (SELECT 1 FROM stock_levels q WHERE q.part_no = p.part_no
                        AND trim(q.warehouse) IN ('05', 'ADC')) AS stocked
         FROM part_master p LEFT JOIN prim ON prim.part_no = p.part_no)
SELECT part_no, 'no_primary_supplier' AS issue FROM base WHERE sid IS NULL
UNION ALL SELECT part_no, 'unknown_supplier' FROM base WHERE sid IS NOT NULL AND NOT known
UNION ALL SELECT part_no, 'no_stock' FROM base WHERE NOT stocked
UNION ALL SELECT part_no, 'no_description' FROM base
  WHERE description IS NULL OR regexp_matches(description, '^[\s\x{00A0}]*$')
