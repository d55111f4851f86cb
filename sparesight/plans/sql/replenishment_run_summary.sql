-- Decision counts per supplier.
SELECT supplier,
       CASE WHEN supplier IN ('9577S', '9588S') THEN 'South Africa'
            WHEN supplier IN ('50888', '50888PRO') THEN 'UK' END AS destination,
       COUNT(*) AS lines, COUNT(DISTINCT pn) AS parts,
       COUNT(*) FILTER (WHERE action = 'hold') AS held, COUNT(*) FILTER (WHERE action = 'erase') AS erased,
       COUNT(*) FILTER (WHERE mode = 'air') AS shipped_air,
       COUNT(*) FILTER (WHERE mode IN ('boat', 'truck')) AS shipped_surface
FROM {{replenishment_decisions}} d
GROUP BY supplier
