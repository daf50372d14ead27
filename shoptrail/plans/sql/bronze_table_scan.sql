-- Typed records of files in the minute-partitioned layout, with landing partitions.
SELECT "timestamp", user_id, session_id, event_type, product_id,
       CASE WHEN regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$') THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
       CASE WHEN regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(price) AS DOUBLE) END AS price,
       category, search_query,
       regexp_extract(object_key, 'year=([^/]+)', 1) AS "year", regexp_extract(object_key, 'month=([^/]+)', 1) AS "month",
       regexp_extract(object_key, 'day=([^/]+)', 1) AS "day", regexp_extract(object_key, 'hour=([^/]+)', 1) AS "hour",
       regexp_extract(object_key, 'minute=([^/]+)', 1) AS "minute"
FROM raw_event_parse JOIN landed_files USING (file_id)
WHERE NOT malformed AND regexp_matches(object_key, '^events/year=[^/]+/month=[^/]+/day=[^/]+/hour=[^/]+/minute=[^/]+/[^/]+$')
