-- The exported hourly revenue report read back.
SELECT "year", "month", "day", "hour", sum(price * quantity) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS purchase_events
FROM clean_events WHERE event_type = 'purchase'
GROUP BY ALL ORDER BY "year" NULLS LAST, "month" NULLS LAST, "day" NULLS LAST, "hour" NULLS LAST
