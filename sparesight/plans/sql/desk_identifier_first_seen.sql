-- Per desk and recognised number: first and last capture and capture count.
SELECT desk, kind, value, min(ts) AS first_ts, max(ts) AS last_ts, COUNT(DISTINCT event_id) AS captures
FROM {{identifier_stream}} i GROUP BY 1, 2, 3
