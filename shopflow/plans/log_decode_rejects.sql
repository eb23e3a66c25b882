-- Launch and action rows that cannot be placed: no device id or no client time.
SELECT DISTINCT 'startup' AS source, seq, CASE WHEN mid IS NULL THEN 'no_mid' ELSE 'no_ts' END AS reason, arrival_time
FROM startup_logs WHERE mid IS NULL OR ts IS NULL
UNION ALL
SELECT DISTINCT 'event' AS source, seq, CASE WHEN mid IS NULL THEN 'no_mid' ELSE 'no_ts' END AS reason, arrival_time
FROM event_logs WHERE mid IS NULL OR ts IS NULL
