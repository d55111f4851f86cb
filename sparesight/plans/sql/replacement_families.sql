-- Parts connected by replacement links, by reachability over undirected links.
WITH RECURSIVE links AS (
  SELECT pn AS a, new_pn AS b FROM replen_suggestions
  WHERE trim(repl_code, ' ' || chr(9)) IN ('11', '12', '21', '22') AND new_pn IS NOT NULL),
e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(v, r) AS (SELECT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r)
SELECT v AS pn, MIN(r) AS family, COUNT(DISTINCT r) AS family_size FROM reach GROUP BY v
