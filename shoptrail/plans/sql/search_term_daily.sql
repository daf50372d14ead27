-- Daily searches and searching sessions per normalised term.
SELECT event_date AS event_day, term, count(*) AS searches, count(DISTINCT session_id) AS sessions
FROM (SELECT *, lower(regexp_replace(search_query, '^\s+|\s+$', '', 'g')) AS term FROM clean_events
      WHERE event_type = 'search' AND search_query IS NOT NULL AND event_ts IS NOT NULL) t
WHERE term <> '' GROUP BY ALL
