-- Views, adds, purchases and ratios per product; the 1000 most viewed.
SELECT product_id, views, adds, purchases,
       CASE WHEN views > 0 THEN adds / views ELSE 0.0 END AS view_to_add_rate,
       CASE WHEN adds > 0 THEN purchases / adds ELSE 0.0 END AS add_to_purchase_rate,
       CASE WHEN views > 0 THEN purchases / views ELSE 0.0 END AS view_to_purchase_rate
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'page_view') AS views,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM clean_events WHERE product_id IS NOT NULL GROUP BY product_id) t
ORDER BY views DESC, product_id LIMIT 1000
