-- Daily defect counts in landed data, by landing day.
WITH raw AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE malformed) AS malformed,
                    count(*) FILTER (WHERE NOT malformed AND ("timestamp" IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL)) AS incomplete
             FROM raw_event_parse GROUP BY file_id),
cl AS (SELECT file_id, count(*) AS clean_rows, count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts,
              count(*) FILTER (WHERE event_type NOT IN ('page_view', 'add_to_cart', 'remove_from_cart', 'purchase', 'search')) AS unknown_type,
              count(*) FILTER (WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND quantity IS NULL) AS bad_quantity,
              count(*) FILTER (WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND price IS NULL) AS bad_price
       FROM clean_events GROUP BY file_id)
SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS landing_day,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(malformed) AS BIGINT) AS malformed,
       CAST(sum(incomplete) AS BIGINT) AS incomplete, CAST(coalesce(sum(clean_rows), 0) AS BIGINT) AS clean_rows,
       CAST(coalesce(sum(null_event_ts), 0) AS BIGINT) AS null_event_ts, CAST(coalesce(sum(unknown_type), 0) AS BIGINT) AS unknown_type,
       CAST(coalesce(sum(bad_quantity), 0) AS BIGINT) AS bad_quantity, CAST(coalesce(sum(bad_price), 0) AS BIGINT) AS bad_price
FROM raw LEFT JOIN cl USING (file_id) JOIN landed_files f USING (file_id) GROUP BY ALL
