-- Parts listed more than once for a supplier, with the first listed line's values.
WITH s AS (SELECT seq, trim(supplier, ' ' || chr(9)) AS supplier, trim(air_supplier, ' ' || chr(9)) AS air,
                  trim(line_type, ' ' || chr(9)) AS lt, pn, sug_qty FROM replen_suggestions),
g AS (SELECT supplier, pn, COUNT(*) AS lines, MIN(seq) AS first_seq FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT g.supplier, g.pn, g.lines, g.first_seq, s.air AS first_air_supplier, s.lt AS first_line_type,
       s.sug_qty AS first_sug_qty
FROM g JOIN s ON s.seq = g.first_seq
