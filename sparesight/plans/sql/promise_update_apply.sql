-- New PO snapshot: the planned update with the greatest (batch_id, seq) wins.
WITH p AS (SELECT * FROM {{promise_update_plan}}),
w AS (SELECT po, po_line, arg_max(new_week, batch_id * 1000000000 + seq) AS wk,
             arg_max(new_day, batch_id * 1000000000 + seq) AS dy, arg_max(comment, batch_id * 1000000000 + seq) AS cm
      FROM p GROUP BY 1, 2)
SELECT l.po, l.po_line, l.supplier_id, l.part_no, l.order_qty, l.is_open,
       CASE WHEN w.po IS NULL THEN l.prom_week ELSE w.wk END AS prom_week,
       CASE WHEN w.po IS NULL THEN l.prom_day ELSE w.dy END AS prom_day,
       CASE WHEN w.po IS NULL THEN l.note ELSE w.cm END AS note,
       CASE WHEN w.po IS NULL THEN l.changed_at ELSE TIMESTAMPTZ '2024-06-12 00:00:00+00' END AS changed_at,
       w.po IS NOT NULL AS updated
FROM po_lines l LEFT JOIN w ON w.po = l.po AND w.po_line = l.po_line
