-- Per term, searching sessions and those that purchased after their first search.
WITH s AS (SELECT session_id, term, min(event_ts) AS first_search
           FROM (SELECT *, lower(regexp_replace(search_query, '^\s+|\s+$', '', 'g')) AS term FROM clean_events
                 WHERE event_type = 'search' AND search_query IS NOT NULL AND event_ts IS NOT NULL) t
           WHERE term <> '' GROUP BY ALL),
     p AS (SELECT session_id, max(event_ts) AS last_purchase FROM clean_events
           WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY ALL)
SELECT term, count(*) AS searching_sessions,
       count(*) FILTER (WHERE last_purchase > first_search) AS converting_sessions,
       count(*) FILTER (WHERE last_purchase > first_search) / count(*) AS conversion_rate
FROM s LEFT JOIN p USING (session_id) GROUP BY term
