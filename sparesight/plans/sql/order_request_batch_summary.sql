-- Per order request file: rows, kept, rejected, date resets and day caps.
WITH r AS (SELECT batch_id, source_file, coalesce(pn, 0) AS pn, CAST(trunc(qty) AS BIGINT) AS tq,
                  coalesce(week_req, 0) AS w, coalesce(day_req, 0) AS d FROM order_requests),
k AS (SELECT *, pn > 0 AND coalesce(tq, 0) > 0 AS kept FROM r)
SELECT batch_id, min(source_file) AS source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE kept) AS kept,
       COUNT(*) FILTER (WHERE NOT kept) AS rejected,
       COUNT(*) FILTER (WHERE kept AND w <= 2425) AS date_reset,
       COUNT(*) FILTER (WHERE kept AND w > 2425 AND d > 5) AS day_capped
FROM k GROUP BY batch_id
