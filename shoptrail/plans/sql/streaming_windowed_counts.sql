-- Five-minute counts per type of rows at most two hours older than their file's landing.
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, event_type, count(*) AS events
FROM clean_events e JOIN landed_files f USING (file_id)
WHERE event_ts IS NOT NULL AND event_ts >= timezone('UTC', f.landed_at) - INTERVAL 2 HOUR
GROUP BY ALL
