-- Each landed file's reported event count against the lines found in it.
SELECT f.file_id, object_key, reported_events, coalesce(n, 0) AS lines_found, coalesce(r, 0) AS records_found,
       reported_events - coalesce(n, 0) AS shortfall,
       CASE WHEN reported_events IS NULL THEN 'unreported' WHEN reported_events = coalesce(n, 0) THEN 'match'
            WHEN reported_events > coalesce(n, 0) THEN 'short' ELSE 'excess' END AS status
FROM landed_files f LEFT JOIN (
  SELECT file_id, count(*) AS n,
         count(*) FILTER (WHERE trim(line, ' ') <> '' AND coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)) AS r
  FROM event_lines GROUP BY file_id) l USING (file_id)
