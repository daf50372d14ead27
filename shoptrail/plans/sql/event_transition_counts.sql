-- How often one event type follows another within a session.
SELECT from_type, to_type, count(*) AS transitions FROM (
  SELECT lag(event_type) OVER (PARTITION BY session_id ORDER BY event_ts, timezone('UTC', f.landed_at), e.file_id, line_no) AS from_type,
         event_type AS to_type,
         row_number() OVER (PARTITION BY session_id ORDER BY event_ts, timezone('UTC', f.landed_at), e.file_id, line_no) AS rn
  FROM clean_events e LEFT JOIN landed_files f USING (file_id) WHERE event_ts IS NOT NULL) t
WHERE rn > 1 GROUP BY ALL
