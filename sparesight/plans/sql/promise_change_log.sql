-- Each planned update with the promised week and day before and after it.
WITH p AS (SELECT * FROM {{promise_update_plan}}),
l AS (SELECT po, po_line, min(prom_week) AS prom_week, min(prom_day) AS prom_day FROM po_lines GROUP BY 1, 2),
o AS (SELECT p.*, row_number() OVER (PARTITION BY po, po_line ORDER BY batch_id, seq) AS k,
             lag(new_week) OVER (PARTITION BY po, po_line ORDER BY batch_id, seq) AS pw,
             lag(new_day) OVER (PARTITION BY po, po_line ORDER BY batch_id, seq) AS pd FROM p)
SELECT o.batch_id, o.seq, o.po, o.po_line,
       CASE WHEN k = 1 THEN l.prom_week ELSE pw END AS old_week,
       CASE WHEN k = 1 THEN l.prom_day ELSE pd END AS old_day, o.new_week, o.new_day
FROM o LEFT JOIN l ON l.po = o.po AND l.po_line = o.po_line
