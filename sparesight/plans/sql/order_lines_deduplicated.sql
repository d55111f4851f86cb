-- One row per order line.
SELECT DISTINCT ON (order_no, line_no) * FROM order_lines
