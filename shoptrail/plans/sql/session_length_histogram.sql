-- Producer sessions by number of events.
SELECT CASE WHEN n >= 32 THEN '32+' WHEN n >= 16 THEN '16-31' WHEN n >= 8 THEN '8-15'
            WHEN n >= 4 THEN '4-7' WHEN n >= 2 THEN '2-3' ELSE '1' END AS bucket,
       count(*) AS sessions, sum(n) AS events
FROM (SELECT session_id, count(*) AS n FROM clean_events GROUP BY session_id) t GROUP BY bucket
