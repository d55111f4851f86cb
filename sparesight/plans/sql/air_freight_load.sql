-- Air freight per supplier and air supplier.
SELECT d.supplier, trim(s.air_supplier, ' ' || chr(9)) AS air_supplier, COUNT(*) AS lines,
       CAST(SUM(s.sug_qty) AS BIGINT) AS pieces, CAST(SUM(s.unit_weight * s.sug_qty) AS DOUBLE) AS total_weight
FROM {{replenishment_decisions}} d JOIN replen_suggestions s ON s.seq = d.seq
WHERE d.mode = 'air'
GROUP BY 1, 2
