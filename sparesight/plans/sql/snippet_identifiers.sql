-- PO number, part number or neither per clipboard capture, by pattern priority.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, text FROM clip_events),
m AS (SELECT event_id, NULLIF(regexp_extract(text, '[0-9]{10}', 0), '') AS po,
             NULLIF(regexp_extract(text, '[0-9]{9}', 0), '') AS part,
             NULLIF(regexp_extract(text, '[0-9]{3} [0-9]{2} [0-9]{2}-[0-9]{2}', 0), '') AS shown FROM e)
SELECT event_id,
       CASE WHEN po IS NOT NULL THEN 'po' WHEN part IS NOT NULL OR shown IS NOT NULL THEN 'part' ELSE 'none' END AS kind,
       coalesce(po, part, regexp_replace(shown, '[^0-9]', '', 'g')) AS value
FROM m
