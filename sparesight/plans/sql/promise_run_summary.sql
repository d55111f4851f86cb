-- Per promise file: rows read, dropped at each step, applied and skipped.
WITH u AS (SELECT batch_id, seq, source_file, coalesce(po, 0) AS po, coalesce(po_line, 0) AS po_line,
                  coalesce(new_week, 0) AS new_week, coalesce(new_day, 0) AS new_day, note FROM promise_updates),
n AS (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, po, po_line, new_week, new_day, note) AS copies FROM u),
stop AS (SELECT batch_id, MIN(seq) AS stop_seq FROM n
         WHERE copies = 1 AND new_week >= 2424 AND (po = 0 OR po_line = 0 OR new_week = 0 OR new_day = 0)
         GROUP BY batch_id),
l AS (SELECT po, po_line, bool_or(is_open) AS is_open FROM po_lines GROUP BY 1, 2),
st AS (SELECT n.batch_id, n.source_file,
              CASE WHEN copies > 1 THEN 'duplicates' WHEN new_week < 2424 THEN 'past'
                   WHEN stop.stop_seq IS NOT NULL AND n.seq >= stop.stop_seq THEN 'stopped'
                   WHEN new_week = 2424 THEN 'current_week'
                   WHEN coalesce(l.is_open, false) THEN 'applied' ELSE 'skipped' END AS stage
       FROM n LEFT JOIN stop USING (batch_id) LEFT JOIN l ON l.po = n.po AND l.po_line = n.po_line)
SELECT batch_id, min(source_file) AS source_file, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE stage = 'duplicates') AS duplicates, COUNT(*) FILTER (WHERE stage = 'past') AS past,
       COUNT(*) FILTER (WHERE stage = 'stopped') AS stopped,
       COUNT(*) FILTER (WHERE stage = 'current_week') AS current_week,
       COUNT(*) FILTER (WHERE stage = 'applied') AS applied, COUNT(*) FILTER (WHERE stage = 'skipped') AS skipped
FROM st GROUP BY batch_id
