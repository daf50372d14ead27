-- The ten most viewed (product, category) pairs.
SELECT product_id, category, count(*) AS view_count
FROM clean_events WHERE event_type = 'page_view' AND product_id IS NOT NULL
GROUP BY ALL ORDER BY view_count DESC, product_id, category NULLS LAST LIMIT 10
