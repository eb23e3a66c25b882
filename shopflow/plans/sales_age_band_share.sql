WITH m AS (
    SELECT * FROM sales_daycount
    WHERE dt = DATE '2024-03-08' AND contains(lower(sku_name), 'watch')
)
-- Matches of 'watch' on 2024-03-08 by buyer age band, with shares.
SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
            WHEN user_age <= 30 THEN '20_to_30' ELSE 'over_30' END AS age_band,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM m GROUP BY 1
