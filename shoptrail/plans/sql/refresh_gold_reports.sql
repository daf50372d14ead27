-- Rows of each of the five reports.
SELECT 'conversion_funnel' AS report, least(count(DISTINCT product_id), 1000) AS result_rows FROM clean_events WHERE product_id IS NOT NULL
UNION ALL SELECT 'hourly_revenue', count(*) FROM (SELECT DISTINCT "year", "month", "day", "hour" FROM clean_events WHERE event_type = 'purchase')
UNION ALL SELECT 'top_viewed_products', least(count(*), 10) FROM (SELECT DISTINCT product_id, category FROM clean_events WHERE event_type = 'page_view' AND product_id IS NOT NULL)
UNION ALL SELECT 'category_performance', count(*) FROM (SELECT DISTINCT event_date, category FROM clean_events WHERE category IS NOT NULL)
UNION ALL SELECT 'daily_user_activity', count(*) FROM (SELECT DISTINCT event_date FROM clean_events)
