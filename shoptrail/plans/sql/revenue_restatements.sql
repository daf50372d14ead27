-- Revenue of each event day by landing day, with what was known at that day's end.
WITH d AS (SELECT c.event_date AS event_day, CAST(timezone('UTC', f.landed_at) AS DATE) AS landing_day, count(*) AS purchases, sum(c.revenue) AS added_revenue
           FROM clean_events c JOIN landed_files f USING (file_id)
           WHERE c.event_type = 'purchase' AND c.revenue IS NOT NULL AND c.event_ts IS NOT NULL GROUP BY ALL),
     k AS (SELECT *, sum(added_revenue) OVER (PARTITION BY event_day ORDER BY landing_day) AS known_revenue,
                  sum(added_revenue) OVER (PARTITION BY event_day) AS day_revenue FROM d)
SELECT event_day, landing_day, purchases, added_revenue, known_revenue,
       CASE WHEN day_revenue > 0 THEN known_revenue / day_revenue ELSE 0.0 END AS known_share
FROM k
