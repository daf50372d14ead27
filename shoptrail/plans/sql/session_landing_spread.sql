-- Landed files and landing span per producer session.
SELECT session_id, count(DISTINCT file_id) AS files, count(*) AS events,
       min(timezone('UTC', f.landed_at)) AS first_landed_at, max(timezone('UTC', f.landed_at)) AS last_landed_at,
       CAST(trunc((epoch_us(max(f.landed_at)) - epoch_us(min(f.landed_at))) / 1000000.0) AS BIGINT) AS landing_span_seconds
FROM clean_events e JOIN landed_files f USING (file_id) GROUP BY session_id
