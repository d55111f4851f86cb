-- Parts to reorder on 2024-06-12 for eight weeks' cover, one scalar subquery per figure.
WITH o AS (SELECT DISTINCT order_no, line_no, part_no, coalesce(qty, 0) AS qty, trim(status) AS status,
                  CAST(entered_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM order_lines WHERE trim(warehouse) IN ('05', 'ADC')),
f AS (SELECT trim(s.supplier_id) AS supplier_id, p.part_no, p.repl_a || p.repl_b AS repl_code,
        coalesce((SELECT SUM(qty) FROM o WHERE o.part_no = p.part_no AND day BETWEEN '2023-06-13' AND '2024-06-12'), 0) AS rolling_demand,
        coalesce((SELECT SUM(qty) FROM o WHERE o.part_no = p.part_no AND day <= '2024-06-12' AND status IN ('2', '7') AND qty > 0), 0) AS open_orders,
        coalesce((SELECT SUM(on_hand) FROM stock_levels l WHERE l.part_no = p.part_no AND trim(warehouse) IN ('05', 'ADC')), 0) AS stock,
        coalesce((SELECT SUM(order_qty) FROM po_lines l WHERE l.part_no = p.part_no AND is_open), 0) AS incoming
      FROM part_master p JOIN part_sourcing s ON s.part_no = p.part_no AND trim(s.scope) = '****' AND trim(s.priority) = '1'),
q AS (SELECT *, open_orders + greatest(ceil(CAST(rolling_demand AS DOUBLE) * 8 / 52), 0) - stock - incoming AS sug_qty FROM f)
SELECT supplier_id, part_no, repl_code, CAST(rolling_demand AS BIGINT) AS rolling_demand, CAST(open_orders AS BIGINT) AS open_orders,
       CAST(stock AS BIGINT) AS stock, CAST(incoming AS BIGINT) AS incoming, CAST(sug_qty AS BIGINT) AS sug_qty
FROM q WHERE sug_qty > 0
