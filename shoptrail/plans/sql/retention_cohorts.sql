-- Day-N retention of users grouped by their first active day.
WITH ud AS (SELECT DISTINCT user_id, event_date AS d FROM clean_events WHERE event_ts IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_day FROM ud GROUP BY user_id),
sz AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
last AS (SELECT max(d) AS last_day FROM ud),
r AS (SELECT cohort_day, CAST(d - cohort_day AS INTEGER) AS day_offset, count(*) AS retained
      FROM ud JOIN c USING (user_id) GROUP BY ALL)
SELECT sz.cohort_day, CAST(o.day_offset AS INTEGER) AS day_offset, cohort_size,
       coalesce(retained, 0) AS retained, coalesce(retained, 0) / cohort_size AS rate
FROM sz CROSS JOIN (SELECT range AS day_offset FROM range(0, 14)) o CROSS JOIN last
LEFT JOIN r ON r.cohort_day = sz.cohort_day AND r.day_offset = o.day_offset
WHERE sz.cohort_day + CAST(o.day_offset AS INTEGER) <= last_day
