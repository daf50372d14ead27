-- Sessions whose events carry more than one user id.
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clean_events GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
