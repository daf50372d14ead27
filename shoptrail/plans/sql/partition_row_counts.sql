-- Clean rows and late rows per event-time hour partition.
SELECT "year", "month", "day", "hour", count(*) AS "rows",
       count(*) FILTER (WHERE timezone('UTC', f.landed_at) > date_trunc('hour', event_ts) + INTERVAL 2 HOUR) AS late_rows
FROM clean_events e LEFT JOIN landed_files f USING (file_id) GROUP BY ALL
