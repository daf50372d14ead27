-- Five-minute slots, aligned to the hour, with no scheduler file.
WITH s AS (SELECT DISTINCT to_timestamp(floor(epoch(landed_at) / 300) * 300) AS slot FROM landed_files WHERE producer = 'scheduler'),
g AS (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot FROM s)
SELECT timezone('UTC', g.slot) AS slot_start FROM g WHERE g.slot NOT IN (SELECT slot FROM s)
