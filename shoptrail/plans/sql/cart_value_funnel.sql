-- Cart value added, removed and bought per day and category.
SELECT event_day, category, added_value, removed_value, purchased_value,
       CASE WHEN added_value > 0 THEN purchased_value / added_value ELSE 0.0 END AS kept_share
FROM (SELECT event_date AS event_day, category,
             coalesce(sum(price * quantity) FILTER (WHERE event_type = 'add_to_cart'), 0.0) AS added_value,
             coalesce(sum(price * quantity) FILTER (WHERE event_type = 'remove_from_cart'), 0.0) AS removed_value,
             coalesce(sum(price * quantity) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchased_value
      FROM clean_events
      WHERE event_ts IS NOT NULL AND category IS NOT NULL
        AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
      GROUP BY ALL) t
