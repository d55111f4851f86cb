-- The stream's final table equals the batch scan of every document.
SELECT * FROM {{document_part_numbers}} d
