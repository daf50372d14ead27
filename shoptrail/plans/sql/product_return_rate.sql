-- Units a session took out of its cart again: the cart ends with its total less the lowest running total, if below 0.
WITH m AS (SELECT session_id, product_id, event_ts, event_type = 'remove_from_cart' AS removed,
                  CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE -quantity END AS change
           FROM clean_events WHERE event_type IN ('add_to_cart', 'remove_from_cart')
             AND product_id IS NOT NULL AND quantity IS NOT NULL AND event_ts IS NOT NULL),
     r AS (SELECT *, sum(change) OVER (PARTITION BY session_id, product_id ORDER BY event_ts, removed
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM m),
     g AS (SELECT product_id, min(event_ts) FILTER (WHERE NOT removed) AS first_add,
                  coalesce(sum(change) FILTER (WHERE NOT removed), 0) AS added, sum(change) - least(min(total), 0) AS kept
           FROM r GROUP BY session_id, product_id)
SELECT product_id, CAST(date_trunc('week', first_add) AS DATE) AS week, CAST(sum(added) AS BIGINT) AS added_units,
       CAST(sum(added - kept) AS BIGINT) AS removed_units,
       CASE WHEN sum(added) > 0 THEN sum(added - kept) / sum(added) ELSE 0.0 END AS return_rate
FROM g WHERE first_add IS NOT NULL GROUP BY ALL
