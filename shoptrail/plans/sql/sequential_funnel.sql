-- Sessions that viewed, then added to cart, then purchased, per day of first event.
WITH t AS (SELECT session_id, event_type, event_ts FROM clean_events WHERE event_ts IS NOT NULL),
f AS (SELECT session_id, min(event_ts) AS first_ts,
             min(event_ts) FILTER (WHERE event_type = 'page_view') AS first_view FROM t GROUP BY session_id),
a AS (SELECT f.session_id, min(t.event_ts) AS first_add FROM f JOIN t USING (session_id)
      WHERE t.event_type = 'add_to_cart' AND t.event_ts >= f.first_view GROUP BY f.session_id),
b AS (SELECT DISTINCT a.session_id FROM a JOIN t USING (session_id)
      WHERE t.event_type = 'purchase' AND t.event_ts >= a.first_add)
SELECT CAST(first_ts AS DATE) AS session_day, count(*) AS sessions,
       count(*) FILTER (WHERE first_view IS NOT NULL) AS viewed,
       count(a.session_id) AS added, count(b.session_id) AS purchased
FROM f LEFT JOIN a USING (session_id) LEFT JOIN b USING (session_id) GROUP BY ALL
