-- (product, price) pairs more than five MADs from the product's median price.
WITH r AS (SELECT product_id, price FROM clean_events
           WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND product_id IS NOT NULL AND price IS NOT NULL),
m AS (SELECT product_id, median(price) AS median_price FROM r GROUP BY product_id),
d AS (SELECT r.product_id, median(abs(price - median_price)) AS mad FROM r JOIN m USING (product_id) GROUP BY r.product_id)
SELECT product_id, price, count(*) AS occurrences, any_value(median_price) AS median_price, any_value(mad) AS mad
FROM r JOIN m USING (product_id) JOIN d USING (product_id)
WHERE mad > 0 AND abs(price - median_price) > 5 * mad GROUP BY product_id, price
