-- Exact daily, 7-day and 28-day distinct active users for every day.
WITH ud AS (SELECT DISTINCT user_id, event_date AS d FROM clean_events WHERE event_ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM ud)
SELECT day,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d = day) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN day - 6 AND day) AS wau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN day - 27 AND day) AS mau
FROM days
