-- The stream's final key-in lines equal the batch job's.
SELECT * FROM {{order_entry_lines}} e
