-- Hours whose count departs from the trailing 24 hours by more than three z.
WITH h AS (SELECT date_trunc('hour', event_ts) AS hs, count(*) AS n FROM clean_events
           WHERE event_ts IS NOT NULL GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(hs), max(hs), INTERVAL 1 HOUR)) AS hs FROM h),
s AS (SELECT g.hs AS hour_start, coalesce(n, 0) AS events,
             row_number() OVER (ORDER BY g.hs) AS i,
             avg(coalesce(n, 0)) OVER (ORDER BY g.hs ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             stddev_pop(coalesce(n, 0)) OVER (ORDER BY g.hs ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS trailing_stddev
      FROM g LEFT JOIN h USING (hs))
SELECT hour_start, events, trailing_mean, trailing_stddev,
       (events - trailing_mean) / trailing_stddev AS z
FROM s WHERE i > 24 AND trailing_stddev <> 0 AND abs((events - trailing_mean) / trailing_stddev) > 3
