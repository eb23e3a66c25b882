-- Distinct devices launched per UTC day.
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
       count(DISTINCT mid) AS dau
FROM startup_logs
WHERE mid IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
