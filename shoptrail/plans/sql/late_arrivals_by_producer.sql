-- Rows landing after their event hour closed, per landing day and producer.
SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS landing_day, f.producer, count(*) AS "rows",
       count(*) FILTER (WHERE timezone('UTC', f.landed_at) > date_trunc('hour', event_ts) + INTERVAL 2 HOUR) AS late_rows,
       count(*) FILTER (WHERE timezone('UTC', f.landed_at) > date_trunc('hour', event_ts) + INTERVAL 2 HOUR) / count(*) AS late_share,
       count(DISTINCT CASE WHEN timezone('UTC', f.landed_at) > date_trunc('hour', event_ts) + INTERVAL 2 HOUR
                           THEN date_trunc('hour', event_ts) END) AS reopened_hours
FROM clean_events e JOIN landed_files f USING (file_id)
WHERE event_ts IS NOT NULL GROUP BY ALL
