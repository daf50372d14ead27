-- Unordered product pairs viewed in at least two common sessions.
WITH i AS (SELECT DISTINCT session_id, product_id FROM clean_events
           WHERE event_type = 'page_view' AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions,
       any_value(na.n) AS a_sessions, any_value(nb.n) AS b_sessions
FROM i a JOIN i b ON a.session_id = b.session_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
