-- Decision of the first matching suggestion line for each worklist capture.
WITH w AS (SELECT * FROM {{worklist_part_numbers}}),
d AS (SELECT * FROM {{replenishment_decisions}}),
f AS (SELECT supplier, pn, MIN(seq) AS seq FROM d GROUP BY 1, 2)
SELECT w.event_id, w.supplier, w.pn, d.seq, coalesce(d.reason, 'no_data') AS reason,
       coalesce(d.action, 'hold') AS action, d.mode
FROM w LEFT JOIN f ON f.supplier = w.supplier AND f.pn = w.pn
LEFT JOIN d ON d.seq = f.seq
