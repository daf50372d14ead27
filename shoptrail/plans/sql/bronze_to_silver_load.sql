-- A full load's clean table equals the clean rows of every line.
SELECT event_ts, event_date, user_id, session_id, event_type, product_id, quantity, price, category,
       search_query, revenue, "year", "month", "day", "hour"
FROM clean_events
