-- Per buying moment of a user and product, its views since the moment before: distinct sessions and hours from the earliest.
WITH r AS (SELECT user_id, product_id, event_ts, session_id, event_type FROM clean_events
           WHERE event_ts IS NOT NULL AND product_id IS NOT NULL AND regexp_matches(user_id, '[^ \t\n\v\f\r]')),
     m AS (SELECT *, lag(bought) OVER (PARTITION BY user_id, product_id ORDER BY bought) AS earlier
           FROM (SELECT DISTINCT user_id, product_id, event_ts AS bought FROM r WHERE event_type = 'purchase')),
     v AS (SELECT m.user_id, m.product_id, m.bought, nullif(count(DISTINCT r.session_id), 0) AS visits,
                  (epoch_us(m.bought) - epoch_us(min(r.event_ts))) / 3.6e9 AS hours
           FROM m LEFT JOIN r ON r.user_id = m.user_id AND r.product_id = m.product_id AND r.event_type = 'page_view'
                AND r.event_ts <= m.bought AND (m.earlier IS NULL OR r.event_ts > m.earlier)
           GROUP BY m.user_id, m.product_id, m.bought)
SELECT product_id, count(*) AS purchases, count(visits) AS viewed_purchases, avg(visits) AS mean_sessions, avg(hours) AS mean_hours
FROM v GROUP BY product_id
