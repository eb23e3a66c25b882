-- The first launch of every device on every UTC day, all days.
WITH usable AS (
    SELECT DISTINCT * FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
), parts AS (
    SELECT *,
        DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date,
        CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS h,
        CAST(floor(((((ts % 86400000) + 86400000) % 86400000) % 3600000) / 60000.0) AS INTEGER) AS m
    FROM usable
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM parts
)
SELECT log_date, mid,
    lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour,
    lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(m AS VARCHAR), 2, '0') AS log_hour_minute,
    seq, uid, appid, area, os, ch, type AS log_type, vs, ts
FROM ranked WHERE rn = 1
