-- Clean event rows from raw lines, with each row's file and line number.
-- Strict JSON objects only; required fields non-null; times must carry a zone.
SELECT file_id, line_no, event_ts, event_date, user_id, session_id, event_type, product_id,
       quantity, price, category, search_query,
       CASE WHEN event_type = 'purchase' THEN price * quantity END AS revenue,
       strftime(event_ts, '%Y') AS "year", strftime(event_ts, '%m') AS "month",
       strftime(event_ts, '%d') AS "day", strftime(event_ts, '%H') AS "hour"
FROM (
  SELECT file_id, line_no,
         timezone('UTC', CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                              THEN try_cast(ts AS TIMESTAMPTZ) END) AS event_ts,
         CAST(timezone('UTC', CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                              THEN try_cast(ts AS TIMESTAMPTZ) END) AS DATE) AS event_date,
         user_id, session_id, lower(trim(event_type, ' ')) AS event_type, product_id,
         CASE WHEN qd IS NOT NULL AND trunc(qd) >= 0 AND trunc(qd) <= 2147483647 THEN CAST(trunc(qd) AS INTEGER) END AS quantity,
         CASE WHEN pd >= 0 THEN pd END AS price,
         trim(category, ' ') AS category, search_query
  FROM (
    SELECT *,
           CASE WHEN regexp_matches(q, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(q) AS DOUBLE) END AS qd,
           CASE WHEN regexp_matches(p, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(p) AS DOUBLE) END AS pd
    FROM (
      SELECT file_id, line_no,
             json_extract_string(j, '$.timestamp') AS ts,
             json_extract_string(j, '$.user_id') AS user_id,
             json_extract_string(j, '$.session_id') AS session_id,
             json_extract_string(j, '$.event_type') AS event_type,
             json_extract_string(j, '$.product_id') AS product_id,
             json_extract_string(j, '$.quantity') AS q,
             json_extract_string(j, '$.price') AS p,
             json_extract_string(j, '$.category') AS category,
             json_extract_string(j, '$.search_query') AS search_query
      FROM (SELECT file_id, line_no,
                   CASE WHEN trim(line, ' ') <> '' AND coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
                        THEN line END AS j
            FROM event_lines) l
      WHERE j IS NOT NULL
    ) r
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
  ) n
) c
