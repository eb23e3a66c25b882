WITH m AS (
    SELECT * FROM sales_daycount
    WHERE dt = DATE '2024-03-08' AND contains(lower(sku_name), 'watch')
)
-- Matches of 'watch' on 2024-03-08 by buyer gender, with shares.
SELECT user_gender, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM m GROUP BY user_gender
