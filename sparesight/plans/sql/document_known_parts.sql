-- Known parts mentioned per document.
SELECT doc_id, part_no, COUNT(*) AS mentions FROM {{document_part_numbers}} m
WHERE part_no IN (SELECT part_no FROM part_master) GROUP BY 1, 2
