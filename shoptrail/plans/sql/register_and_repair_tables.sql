-- The clean table's partitions: distinct event hours, the NULL one included.
SELECT DISTINCT "year", "month", "day", "hour" FROM clean_events
