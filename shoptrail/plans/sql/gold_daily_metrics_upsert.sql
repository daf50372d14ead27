-- The gold table after the merge equals product daily metrics over all lines.
SELECT event_date AS event_day, e.product_id,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS units,
       sum(revenue) AS revenue, any_value(c.category) AS catalog_category
FROM clean_events e LEFT JOIN product_catalog c USING (product_id)
WHERE e.product_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY event_date, e.product_id
