-- Order requests that cannot be keyed in.
WITH r AS (SELECT batch_id, seq, source_file, coalesce(pn, 0) AS pn, CAST(trunc(qty) AS BIGINT) AS tq
           FROM order_requests)
SELECT batch_id, seq, source_file,
       CASE WHEN pn = 0 THEN 'no_part' WHEN pn < 0 THEN 'bad_part'
            WHEN tq IS NULL OR tq = 0 THEN 'no_qty' ELSE 'bad_qty' END AS reason
FROM r WHERE NOT (pn > 0 AND coalesce(tq, 0) > 0)
