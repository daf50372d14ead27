-- Purchase revenue by day and catalog category, day subtotals and a grand total.
SELECT CAST(2 - GROUPING(event_day) - GROUPING(category) AS INTEGER) AS level,
       event_day, category, sum(revenue) AS revenue, count(*) AS purchases
FROM (SELECT event_date AS event_day, coalesce(c.category, 'unknown') AS category, revenue
      FROM clean_events e LEFT JOIN product_catalog c USING (product_id)
      WHERE event_type = 'purchase' AND revenue IS NOT NULL AND event_ts IS NOT NULL) t
GROUP BY ROLLUP (event_day, category)
