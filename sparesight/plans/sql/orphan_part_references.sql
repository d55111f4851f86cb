-- Per source table, rows naming a part missing from the part master.
SELECT 'stock_levels' AS source_table, part_no, COUNT(*) AS rows FROM stock_levels
WHERE part_no NOT IN (SELECT part_no FROM part_master) GROUP BY part_no
UNION ALL
SELECT 'part_sourcing', part_no, COUNT(*) FROM part_sourcing
WHERE part_no NOT IN (SELECT part_no FROM part_master) GROUP BY part_no
UNION ALL
SELECT 'order_lines', part_no, COUNT(*) FROM order_lines
WHERE part_no NOT IN (SELECT part_no FROM part_master) GROUP BY part_no
