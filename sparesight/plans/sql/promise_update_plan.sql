-- Promise updates to apply for run date 2024-06-12 (current week 2424), step by step.
WITH u AS (SELECT batch_id, seq, coalesce(po, 0) AS po, coalesce(po_line, 0) AS po_line,
                  coalesce(new_week, 0) AS new_week, coalesce(new_day, 0) AS new_day, note FROM promise_updates),
s1 AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, po, po_line, new_week, new_day, note) AS n
                      FROM u) WHERE n = 1),
s2 AS (SELECT * FROM s1 WHERE new_week >= 2424),
stop AS (SELECT batch_id, MIN(seq) AS stop_seq FROM s2
         WHERE po = 0 OR po_line = 0 OR new_week = 0 OR new_day = 0 GROUP BY batch_id),
s3 AS (SELECT s2.* FROM s2 LEFT JOIN stop USING (batch_id) WHERE stop.stop_seq IS NULL OR s2.seq < stop.stop_seq),
s4 AS (SELECT * FROM s3 WHERE new_week > 2424),
s5 AS (SELECT * FROM s4 WHERE EXISTS (SELECT 1 FROM po_lines p WHERE p.po = s4.po AND p.po_line = s4.po_line
                                      AND p.is_open)),
c AS (SELECT *, CASE WHEN lag(po) OVER (PARTITION BY batch_id ORDER BY seq) <> po THEN 1 ELSE 0 END AS chg FROM s5)
SELECT batch_id, seq, po, po_line, new_week, CASE WHEN new_day > 5 THEN 5 ELSE new_day END AS new_day,
       rpad(coalesce(note, 'Promise updated.'), 57, ' ') || '-20240612' AS comment,
       CAST(1 + SUM(chg) OVER (PARTITION BY batch_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS INTEGER) AS run
FROM c
