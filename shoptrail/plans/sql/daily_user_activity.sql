-- Exact distinct users, sessions and events per day.
SELECT event_date AS event_day, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, count(*) AS total_events
FROM clean_events GROUP BY ALL ORDER BY event_day NULLS LAST
