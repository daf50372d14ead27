-- Landed files not committed by any run, with attempts and the latest attempt's status.
SELECT f.file_id, timezone('UTC', f.landed_at) AS landed_at, count(rf.run_id) AS attempts,
       arg_max(r.status, (r.started_at, r.run_id)) AS last_status
FROM landed_files f LEFT JOIN run_files rf USING (file_id) LEFT JOIN job_runs r USING (run_id)
WHERE f.file_id NOT IN (SELECT file_id FROM run_files WHERE committed_at IS NOT NULL)
GROUP BY f.file_id, f.landed_at
