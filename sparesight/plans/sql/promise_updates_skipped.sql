-- Due promise updates whose PO line is closed or unknown.
WITH u AS (SELECT batch_id, seq, coalesce(po, 0) AS po, coalesce(po_line, 0) AS po_line,
                  coalesce(new_week, 0) AS new_week, coalesce(new_day, 0) AS new_day, note FROM promise_updates),
s1 AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, po, po_line, new_week, new_day, note) AS n
                      FROM u) WHERE n = 1),
s2 AS (SELECT * FROM s1 WHERE new_week >= 2424),
stop AS (SELECT batch_id, MIN(seq) AS stop_seq FROM s2
         WHERE po = 0 OR po_line = 0 OR new_week = 0 OR new_day = 0 GROUP BY batch_id),
s3 AS (SELECT s2.* FROM s2 LEFT JOIN stop USING (batch_id) WHERE stop.stop_seq IS NULL OR s2.seq < stop.stop_seq),
s4 AS (SELECT * FROM s3 WHERE new_week > 2424),
l AS (SELECT po, po_line, bool_or(is_open) AS is_open FROM po_lines GROUP BY 1, 2)
SELECT s4.batch_id, s4.seq, s4.po, s4.po_line, CASE WHEN l.po IS NULL THEN 'unknown' ELSE 'closed' END AS reason
FROM s4 LEFT JOIN l ON l.po = s4.po AND l.po_line = s4.po_line
WHERE l.is_open IS NULL OR NOT l.is_open
