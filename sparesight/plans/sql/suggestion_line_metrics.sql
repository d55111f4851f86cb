-- Available stock, draw and weight per suggestion line.
SELECT seq, avail + rns AS available,
       CAST(sug_qty AS DOUBLE) / (avail + rns + 0.01) AS draw,
       CAST(unit_weight * sug_qty AS DOUBLE) AS line_weight
FROM replen_suggestions
