-- Devices first seen on a day that launched again so many days later.
WITH active AS (
    SELECT DISTINCT mid, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS day
    FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
),
firsts AS (SELECT mid, min(day) AS first_date FROM active GROUP BY mid),
sizes AS (SELECT first_date, count(*) AS started FROM firsts GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_later, count(*) AS devices, count(*) / any_value(started) AS share
FROM active JOIN firsts USING (mid) JOIN sizes USING (first_date)
GROUP BY first_date, day
