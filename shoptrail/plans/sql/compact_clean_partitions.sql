-- Rows per clean hour partition.
SELECT "year", "month", "day", "hour", count(*) AS "rows" FROM clean_events GROUP BY ALL
