-- Daily cart sessions and those that bought nothing.
SELECT session_day, count(*) FILTER (WHERE carted) AS cart_sessions,
       count(*) FILTER (WHERE carted AND NOT bought) AS abandoned_sessions,
       CASE WHEN count(*) FILTER (WHERE carted) > 0
            THEN count(*) FILTER (WHERE carted AND NOT bought) / count(*) FILTER (WHERE carted) ELSE 0.0 END AS abandonment_rate
FROM (SELECT session_id, CAST(min(event_ts) AS DATE) AS session_day,
             bool_or(event_type = 'add_to_cart') AS carted, bool_or(event_type = 'purchase') AS bought
      FROM clean_events WHERE event_ts IS NOT NULL GROUP BY session_id) t
GROUP BY session_day
