-- Hourly first-launch counts on 2024-03-08 and the day before, 24 hours filled.
WITH usable AS (
    SELECT DISTINCT seq, mid, ts FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
), ranked AS (
    SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
        lpad(CAST(CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour,
        row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER), mid ORDER BY ts, seq) AS rn
    FROM usable
), hours AS (
    SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)
)
SELECT hours.hour,
    CAST(count(*) FILTER (WHERE r.log_date = DATE '2024-03-08') AS DOUBLE) AS today,
    CAST(count(*) FILTER (WHERE r.log_date = DATE '2024-03-07') AS DOUBLE) AS yesterday
FROM hours LEFT JOIN ranked r ON r.log_hour = hours.hour AND r.rn = 1
GROUP BY hours.hour
