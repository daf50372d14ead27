-- Well-formed raw records with the landing minute of their file.
SELECT "timestamp", user_id, session_id, event_type, product_id, quantity, price, category, search_query,
       strftime(timezone('UTC', landed_at), '%Y') AS "year", strftime(timezone('UTC', landed_at), '%m') AS "month",
       strftime(timezone('UTC', landed_at), '%d') AS "day", strftime(timezone('UTC', landed_at), '%H') AS "hour",
       strftime(timezone('UTC', landed_at), '%M') AS "minute"
FROM raw_event_parse JOIN landed_files USING (file_id) WHERE NOT malformed
