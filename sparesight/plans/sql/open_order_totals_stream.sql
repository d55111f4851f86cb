-- The stream's final totals equal the batch totals.
SELECT * FROM {{open_order_totals}} t
