-- Key-in fields of valid order requests for run date 2024-06-12 (current week 2424).
WITH r AS (SELECT batch_id, seq, coalesce(pn, 0) AS pn, CAST(trunc(qty) AS BIGINT) AS tq,
                  coalesce(week_req, 0) AS w, coalesce(day_req, 0) AS d FROM order_requests),
k AS (SELECT * FROM r WHERE pn > 0 AND tq > 0)
SELECT batch_id, seq, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY seq) - 1 AS BIGINT) AS position,
       right('000000000' || CAST(pn AS VARCHAR), 18) AS part_field,
       right('00000000' || CAST(tq AS VARCHAR), 8) AS qty_field,
       right('0000' || CAST(CASE WHEN w <= 2424 + 1 THEN 0 ELSE w END AS VARCHAR), 4) AS week_field,
       right('0' || CAST(CASE WHEN w <= 2424 + 1 THEN 0 WHEN d > 5 THEN 5 ELSE d END AS VARCHAR), 1) AS day_field
FROM k
