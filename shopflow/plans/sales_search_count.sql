WITH m AS (
    SELECT * FROM sales_daycount
    WHERE dt = DATE '2024-03-08' AND contains(lower(sku_name), 'watch')
)
-- Number of sales rows of 2024-03-08 whose item name contains 'watch'.
SELECT count(*) AS matches FROM m
