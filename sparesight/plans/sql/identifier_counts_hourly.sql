-- Recognised events per hour of capture (UTC) and kind.
SELECT date_trunc('hour', ts) AS window_start, kind, COUNT(DISTINCT event_id) AS events
FROM {{identifier_stream}} i GROUP BY 1, 2
