-- Each part with its primary supplier, the supplier's name and the replacement code.
SELECT p.part_no, p.description, trim(m.supplier_id) AS primary_supplier_id, s.supplier_name,
       p.repl_a || p.repl_b AS repl_code
FROM part_master p
LEFT JOIN part_sourcing m ON m.part_no = p.part_no AND trim(m.scope) = '****' AND trim(m.priority) = '1'
LEFT JOIN supplier_master s ON trim(s.supplier_id) = trim(m.supplier_id)
