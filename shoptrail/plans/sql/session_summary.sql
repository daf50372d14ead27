-- Span, activity and revenue per producer session.
SELECT session_id, count(DISTINCT user_id) AS users, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(trunc((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, sum(revenue) AS revenue
FROM clean_events GROUP BY session_id
