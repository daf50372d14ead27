-- Event products and categories checked against the catalog.
SELECT e.product_id, c.product_id IS NOT NULL AS in_catalog, count(*) AS events,
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND e.category IS NOT NULL AND lower(e.category) <> c.category) AS category_mismatch,
       count(*) FILTER (WHERE e.category IS NULL) AS null_category
FROM clean_events e LEFT JOIN product_catalog c USING (product_id)
WHERE e.product_id IS NOT NULL GROUP BY e.product_id, c.product_id
