-- Per-user sessions rebuilt with a thirty-minute inactivity gap.
SELECT user_id, CAST(session_seq AS INTEGER) AS session_seq, min(event_ts) AS session_start,
       max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, sum(revenue) AS revenue
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_seq
      FROM (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev
            FROM clean_events WHERE event_ts IS NOT NULL) a) b
GROUP BY user_id, session_seq
