-- Part numbers read from copied suggestion-list lines.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM clip_events WHERE screen = 'replenishment'),
t AS (SELECT event_id, trim(supplier) AS supplier,
             replace(replace(right(text, 12), ' ', ''), '-', '') AS digits FROM e)
SELECT event_id, supplier,
       CASE WHEN regexp_full_match(digits, '[0-9]+') THEN CAST(digits AS BIGINT) END AS pn
FROM t
