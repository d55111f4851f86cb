-- Top 20 parts per warehouse by open order quantity.
WITH ol AS (SELECT DISTINCT ON (order_no, line_no) * FROM order_lines),
per AS (SELECT trim(warehouse) AS warehouse, part_no, CAST(coalesce(SUM(qty), 0) AS BIGINT) AS ordered_qty,
               COUNT(*) AS lines
        FROM ol WHERE trim(status) IN ('2', '7') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY warehouse ORDER BY ordered_qty DESC, part_no) AS rnk FROM per)
SELECT warehouse, CAST(rnk AS INTEGER) AS rank, part_no, ordered_qty, lines FROM r WHERE rnk <= 20
