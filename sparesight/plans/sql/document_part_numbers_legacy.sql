-- Part-number matches with the neighbouring non-digit characters consumed.
WITH m AS (SELECT doc_id, regexp_extract_all(text,
  '[^0-9][0-9]{3}[ \t\n\r\f\x0B\x{00A0}]?[0-9]{2}[ \t\n\r\f\x0B\x{00A0}]?[0-9]{2}-?[0-9]{2}[^0-9]', 0) AS ms
  FROM part_docs WHERE text IS NOT NULL),
u AS (SELECT doc_id, UNNEST(range(len(ms))) AS position, UNNEST(ms) AS raw_match FROM m)
SELECT doc_id, CAST(position AS INTEGER) AS position, raw_match,
       regexp_replace(raw_match, '[^0-9]', '', 'g') AS part_no
FROM u
