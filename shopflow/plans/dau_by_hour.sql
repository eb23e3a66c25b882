-- Devices per UTC day by the hour of their first launch that day.
WITH usable AS (
    SELECT DISTINCT seq, mid, ts FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
), ranked AS (
    SELECT *,
        DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
        row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER), mid ORDER BY ts, seq) AS rn
    FROM usable
)
SELECT log_date,
       lpad(CAST(CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour,
       count(*) AS dau
FROM ranked WHERE rn = 1
GROUP BY 1, 2
