-- Units added to and removed from carts per day and product.
SELECT event_date AS event_day, product_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'add_to_cart'), 0) AS BIGINT) AS added_units,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'remove_from_cart'), 0) AS BIGINT) AS removed_units,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'add_to_cart'), 0)
          - coalesce(sum(quantity) FILTER (WHERE event_type = 'remove_from_cart'), 0) AS BIGINT) AS net_units
FROM clean_events
WHERE product_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('add_to_cart', 'remove_from_cart')
GROUP BY ALL
