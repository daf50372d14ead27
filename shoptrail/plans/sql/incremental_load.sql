-- Rows appended by an incremental run: clean rows of files no run committed.
SELECT event_ts, event_date, user_id, session_id, event_type, product_id, quantity, price, category,
       search_query, revenue, "year", "month", "day", "hour"
FROM clean_events
WHERE file_id NOT IN (SELECT file_id FROM run_files WHERE committed_at IS NOT NULL)
