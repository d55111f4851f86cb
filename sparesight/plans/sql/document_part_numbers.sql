-- Part numbers not touching other digits. RE2 has no lookarounds, so the text
-- is padded with a non-digit at both ends and every non-digit is doubled;
-- a match then consumes one copy on each side and leaves the other copy as
-- the next match's boundary. Inner separators appear doubled and are undone.
WITH d AS (SELECT doc_id, regexp_replace(chr(1) || text || chr(1), '([^0-9])', '\1\1', 'g') AS t
           FROM part_docs WHERE text IS NOT NULL),
m AS (SELECT doc_id, regexp_extract_all(t,
  '[^0-9]([0-9]{3}(?:[ \t\n\r\f\x0B\x{00A0}]{2})?[0-9]{2}(?:[ \t\n\r\f\x0B\x{00A0}]{2})?[0-9]{2}(?:--)?[0-9]{2})[^0-9]',
  1) AS ms FROM d),
u AS (SELECT doc_id, UNNEST(range(len(ms))) AS position, UNNEST(ms) AS doubled FROM m),
r AS (SELECT doc_id, position, regexp_replace(doubled, '([^0-9])[^0-9]', '\1', 'g') AS raw_match FROM u)
SELECT doc_id, CAST(position AS INTEGER) AS position, raw_match,
       regexp_replace(raw_match, '[^0-9]', '', 'g') AS part_no
FROM r
