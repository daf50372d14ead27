-- Every non-blank raw line as nine text fields, malformed lines flagged.
SELECT file_id, line_no,
       json_extract_string(CASE WHEN ok THEN line END, '$.timestamp') AS "timestamp",
       json_extract_string(CASE WHEN ok THEN line END, '$.user_id') AS user_id,
       json_extract_string(CASE WHEN ok THEN line END, '$.session_id') AS session_id,
       json_extract_string(CASE WHEN ok THEN line END, '$.event_type') AS event_type,
       json_extract_string(CASE WHEN ok THEN line END, '$.product_id') AS product_id,
       json_extract_string(CASE WHEN ok THEN line END, '$.quantity') AS quantity,
       json_extract_string(CASE WHEN ok THEN line END, '$.price') AS price,
       json_extract_string(CASE WHEN ok THEN line END, '$.category') AS category,
       json_extract_string(CASE WHEN ok THEN line END, '$.search_query') AS search_query,
       NOT ok AS malformed
FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
      FROM event_lines WHERE trim(line, ' ') <> '') l
