-- Each category's share of its day's purchase revenue.
SELECT event_day, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY event_day) > 0
            THEN revenue / sum(revenue) OVER (PARTITION BY event_day) ELSE 0.0 END AS share
FROM (SELECT event_date AS event_day, category, sum(revenue) AS revenue FROM clean_events
      WHERE event_type = 'purchase' AND revenue IS NOT NULL AND event_ts IS NOT NULL AND category IS NOT NULL
      GROUP BY ALL) t
