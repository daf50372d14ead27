-- Views and purchases credited to the session's latest strictly earlier search, once per term searched then.
WITH s AS (SELECT DISTINCT session_id, event_ts AS searched, lower(regexp_replace(search_query, '^\s+|\s+$', '', 'g')) AS term
           FROM clean_events WHERE event_type = 'search' AND search_query IS NOT NULL AND event_ts IS NOT NULL),
     t AS (SELECT DISTINCT session_id, searched FROM s WHERE term <> ''),
     r AS (SELECT session_id, event_ts, event_type, product_id, revenue FROM clean_events
           WHERE event_type IN ('page_view', 'purchase') AND product_id IS NOT NULL AND event_ts IS NOT NULL),
     c AS (SELECT r.*, t.searched FROM r ASOF JOIN t ON r.session_id = t.session_id AND r.event_ts > t.searched)
SELECT term, product_id, count(DISTINCT c.session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, sum(revenue) AS revenue
FROM c JOIN s ON c.session_id = s.session_id AND c.searched = s.searched AND s.term <> ''
GROUP BY term, product_id
