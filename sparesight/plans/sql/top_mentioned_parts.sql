-- The 100 part numbers mentioned in the most documents.
WITH m AS (SELECT * FROM {{document_part_numbers}}),
p AS (SELECT part_no, COUNT(DISTINCT doc_id) AS documents, COUNT(*) AS mentions FROM m GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY documents DESC, part_no) AS rnk FROM p)
SELECT part_no, CAST(rnk AS INTEGER) AS rank, documents, mentions FROM r WHERE rnk <= 100
