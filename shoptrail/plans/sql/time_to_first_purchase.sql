-- Time from a session's first event to its first purchase.
WITH t AS (SELECT session_id, event_type, event_ts FROM clean_events WHERE event_ts IS NOT NULL),
s AS (SELECT session_id, min(event_ts) AS first_ts,
             min(event_ts) FILTER (WHERE event_type = 'purchase') AS first_purchase_ts
      FROM t GROUP BY session_id HAVING first_purchase_ts IS NOT NULL)
SELECT s.session_id, first_ts, first_purchase_ts,
       CAST(trunc((epoch_us(first_purchase_ts) - epoch_us(first_ts)) / 1000000.0) AS BIGINT) AS seconds,
       (SELECT count(*) FROM t WHERE t.session_id = s.session_id AND t.event_ts < s.first_purchase_ts) AS events_before
FROM s
