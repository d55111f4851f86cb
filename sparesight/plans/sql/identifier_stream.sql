-- Recognised PO or part number per distinct capture, in paste form.
WITH s AS (SELECT * FROM {{snippet_identifiers}} x),
e AS (SELECT DISTINCT ON (event_id) event_id, ts, desk FROM clip_events)
SELECT e.event_id, e.ts, e.desk, s.kind, CASE WHEN s.kind = 'part' THEN s.value || '     ' ELSE s.value END AS value
FROM e JOIN s USING (event_id) WHERE s.kind <> 'none'
