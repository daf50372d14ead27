-- Mean and peak events per weekday and hour of day over every calendar hour.
WITH h AS (SELECT date_trunc('hour', event_ts) AS hs, count(*) AS n FROM clean_events
           WHERE event_ts IS NOT NULL GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(hs), max(hs), INTERVAL 1 HOUR)) AS hs FROM h)
SELECT CAST(isodow(g.hs) AS INTEGER) AS weekday, CAST(hour(g.hs) AS INTEGER) AS hour_of_day,
       count(*) AS hours, avg(coalesce(n, 0)) AS avg_events, max(coalesce(n, 0)) AS max_events
FROM g LEFT JOIN h USING (hs) GROUP BY ALL
