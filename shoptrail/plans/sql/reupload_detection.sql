-- Files whose lines repeat an earlier file's line for line.
WITH c AS (SELECT file_id, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body, count(*) AS lines
           FROM event_lines GROUP BY file_id),
m AS (SELECT c.*, timezone('UTC', f.landed_at) AS landed_at,
             first_value(file_id) OVER (PARTITION BY body ORDER BY timezone('UTC', f.landed_at), file_id) AS original_file_id,
             first_value(timezone('UTC', f.landed_at)) OVER (PARTITION BY body ORDER BY timezone('UTC', f.landed_at), file_id) AS original_landed_at
      FROM c JOIN landed_files f USING (file_id))
SELECT file_id, original_file_id, lines,
       CAST(trunc((epoch_us(landed_at) - epoch_us(original_landed_at)) / 1000000.0) AS BIGINT) AS landed_after_seconds
FROM m WHERE file_id <> original_file_id
