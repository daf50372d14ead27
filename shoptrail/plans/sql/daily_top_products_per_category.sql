-- The three most viewed catalog products per catalog category and day.
SELECT event_day, category, CAST(rank AS INTEGER) AS rank, product_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY event_day, category ORDER BY views DESC, product_id) AS rank
  FROM (SELECT event_date AS event_day, c.category, product_id, count(*) AS views
        FROM clean_events e JOIN product_catalog c USING (product_id)
        WHERE event_type = 'page_view' AND event_ts IS NOT NULL GROUP BY ALL) a) r
WHERE rank <= 3
