-- One row accounting for every non-blank raw line.
WITH raw AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE malformed) AS malformed,
         count(*) FILTER (WHERE NOT malformed AND ("timestamp" IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL)) AS incomplete
  FROM raw_event_parse),
silver AS (SELECT count(*) AS silver_rows, count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts FROM clean_events)
SELECT raw_rows, malformed, incomplete, silver_rows, null_event_ts,
       raw_rows - malformed - incomplete - silver_rows AS unaccounted
FROM raw, silver
