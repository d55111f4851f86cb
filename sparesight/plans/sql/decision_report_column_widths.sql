-- Display width of each decision report column.
WITH d AS (SELECT * FROM {{replenishment_decisions}}),
r AS (SELECT coalesce(CAST(seq AS VARCHAR), '') AS seq, coalesce(supplier, '') AS supplier,
             coalesce(CAST(pn AS VARCHAR), '') AS pn, coalesce(reason, '') AS reason,
             coalesce(action, '') AS action, coalesce(mode, '') AS mode FROM d)
SELECT column_name, CAST(greatest(length(column_name), max(length(value))) AS INTEGER) AS width
FROM (UNPIVOT r ON seq, supplier, pn, reason, action, mode INTO NAME column_name VALUE value)
GROUP BY column_name
