-- Daily price range per product from cart and purchase events, with list price.
SELECT event_date AS event_day, e.product_id, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, count(*) AS observations, any_value(c.list_price) AS list_price
FROM clean_events e LEFT JOIN product_catalog c USING (product_id)
WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
  AND e.product_id IS NOT NULL AND price IS NOT NULL AND event_ts IS NOT NULL
GROUP BY event_date, e.product_id
