-- Non-blank raw lines that yield no clean row, with the first reason.
SELECT p.file_id, p.line_no, l.line,
       CASE WHEN malformed THEN 'malformed'
            WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN session_id IS NULL THEN 'missing_session_id'
            ELSE 'missing_event_type' END AS reason
FROM raw_event_parse p JOIN event_lines l USING (file_id, line_no)
WHERE malformed OR "timestamp" IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL
