-- Each day's active users split into first-time and returning.
WITH ud AS (SELECT user_id, event_date AS d, bool_or(event_type = 'purchase') AS bought
            FROM clean_events WHERE event_ts IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, min(d) AS first_day FROM ud GROUP BY user_id)
SELECT d AS event_day, count(*) AS active_users, count(*) FILTER (WHERE d = first_day) AS new_users,
       count(*) FILTER (WHERE d <> first_day) AS returning_users, count(*) FILTER (WHERE bought) AS purchasing_users
FROM ud JOIN f USING (user_id) GROUP BY d
