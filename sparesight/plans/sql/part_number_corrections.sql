-- Unknown numbers and the known parts at Hamming distance 1, by comparing all pairs.
WITH n AS (
  SELECT CAST(pn AS VARCHAR) AS named_no, event_id AS id, 'c' AS kind FROM {{worklist_part_numbers}} w
  UNION ALL SELECT CAST(pn AS VARCHAR), row_number() OVER (), 'r' FROM order_requests
  UNION ALL SELECT part_no, doc_id, 'd' FROM {{document_part_numbers}} d),
c AS (SELECT named_no, COUNT(DISTINCT id) FILTER (WHERE kind = 'c') AS captures, COUNT(DISTINCT id) FILTER (WHERE kind = 'r') AS requests,
             COUNT(DISTINCT id) FILTER (WHERE kind = 'd') AS documents
      FROM n WHERE regexp_full_match(named_no, '[0-9]{9}') AND named_no NOT IN (SELECT part_no FROM part_master) GROUP BY 1),
p AS (SELECT DISTINCT part_no FROM part_master WHERE regexp_full_match(part_no, '[0-9]{9}'))
SELECT named_no, part_no, CAST(list_position(list_transform(range(1, 10), lambda i: named_no[i] <> part_no[i]), true) AS INTEGER) AS place,
       captures, requests, documents
FROM c JOIN p ON hamming(named_no, part_no) = 1
