-- Distinct devices launched per UTC day and hour.
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
       lpad(CAST(CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour,
       count(DISTINCT mid) AS devices
FROM startup_logs
WHERE mid IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
