-- Where each replacement chain ends, by walking links one at a time.
WITH RECURSIVE links AS (
  SELECT pn, arg_min(new_pn, seq) AS new_pn FROM replen_suggestions
  WHERE trim(repl_code, ' ' || chr(9)) IN ('11', '12', '21', '22') AND new_pn IS NOT NULL GROUP BY pn),
walk(start, cur, steps) AS (
  SELECT pn, new_pn, 1 FROM links
  UNION ALL
  SELECT w.start, l.new_pn, w.steps + 1 FROM walk w JOIN links l ON l.pn = w.cur
  WHERE w.steps <= (SELECT COUNT(*) FROM links)),
ends AS (SELECT w.start, w.cur, w.steps FROM walk w WHERE w.cur NOT IN (SELECT pn FROM links))
SELECT l.pn, e.cur AS final_pn, CAST(e.steps AS INTEGER) AS steps, e.start IS NULL AS cyclic
FROM links l LEFT JOIN ends e ON e.start = l.pn
