-- Total, distinct and repeated clean rows per event day.
SELECT event_date AS event_day, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT event_ts, event_date, user_id, session_id, event_type, product_id, quantity, price, category,
             search_query, revenue, "year", "month", "day", "hour", count(*) AS n
      FROM clean_events GROUP BY ALL) t
GROUP BY event_date
