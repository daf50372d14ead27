-- Delay from event time to file landing, per landing day, nearest-rank percentiles.
WITH r AS (SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS landing_day,
                  CAST(trunc((epoch_us(timezone('UTC', f.landed_at)) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag
           FROM clean_events e JOIN landed_files f USING (file_id) WHERE event_ts IS NOT NULL)
SELECT landing_day, count(*) AS "rows", min(lag) AS min_lag,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, quantile_disc(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag < 0) AS ahead_rows
FROM r GROUP BY landing_day
