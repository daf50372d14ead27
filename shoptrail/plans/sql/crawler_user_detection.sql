-- Users with at least five percent of a day's events.
SELECT user_id, event_day, events, share, page_view_share FROM (
  SELECT user_id, event_date AS event_day, count(*) AS events,
         count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share,
         count(*) FILTER (WHERE event_type = 'page_view') / count(*) AS page_view_share
  FROM clean_events WHERE event_ts IS NOT NULL GROUP BY user_id, event_date) t
WHERE share >= 0.05
