-- Devices per UTC day on which they launched for the first time ever.
WITH first_day AS (
    SELECT mid, min(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER)) AS log_date
    FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
    GROUP BY mid
)
SELECT log_date, count(*) AS new_devices FROM first_day GROUP BY log_date
