-- Daily event counts per category, in total and per type.
SELECT event_date AS event_day, category, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'search') AS searches
FROM clean_events WHERE category IS NOT NULL
GROUP BY ALL ORDER BY event_day NULLS LAST, category NULLS LAST
