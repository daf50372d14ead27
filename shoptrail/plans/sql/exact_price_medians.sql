-- Exact median and mean purchase price per day and catalog category.
SELECT event_date AS event_day, c.category, count(*) AS "rows",
       median(price) AS median_price, avg(price) AS mean_price
FROM clean_events e JOIN product_catalog c USING (product_id)
WHERE event_type = 'purchase' AND price IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
