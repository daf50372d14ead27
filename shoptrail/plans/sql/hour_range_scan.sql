-- Clean rows of the hours 2026-02-05T00 to 2026-02-05T23.
SELECT event_ts, event_date, user_id, session_id, event_type, product_id, quantity, price, category,
       search_query, revenue, "year", "month", "day", "hour"
FROM clean_events WHERE "year" || "month" || "day" || "hour" BETWEEN '2026020500' AND '2026020523'
