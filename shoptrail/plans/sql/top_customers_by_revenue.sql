-- The hundred users with the most purchase revenue.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, * FROM (
  SELECT user_id, sum(revenue) AS revenue, count(*) AS purchases,
         min(event_ts) AS first_purchase, max(event_ts) AS last_purchase
  FROM clean_events WHERE event_type = 'purchase' AND revenue IS NOT NULL GROUP BY user_id
  ORDER BY revenue DESC, user_id LIMIT 100) t
