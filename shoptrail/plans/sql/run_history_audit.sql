-- Files, commits, retries, duration and failure streak per run.
WITH t AS (SELECT rf.*, r.started_at,
                  row_number() OVER (PARTITION BY rf.file_id ORDER BY r.started_at, r.run_id) > 1 AS retried
           FROM run_files rf JOIN job_runs r USING (run_id)),
pr AS (SELECT run_id, count(*) AS files, count(committed_at) AS committed, count(*) FILTER (WHERE retried) AS retried
       FROM t GROUP BY run_id),
o AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS i
      FROM job_runs)
SELECT o.run_id, status, coalesce(files, 0) AS files, coalesce(committed, 0) AS committed, coalesce(retried, 0) AS retried,
       CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS duration_seconds,
       CAST(i - 1 - coalesce((SELECT max(o2.i) FROM o o2 WHERE o2.i < o.i AND o2.status = 'SUCCEEDED'), 0) AS INTEGER) AS failed_before
FROM o LEFT JOIN pr USING (run_id)
