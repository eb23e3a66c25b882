-- Every row of the daily sales table for 2024-03-08.
SELECT * FROM sales_daycount WHERE dt = DATE '2024-03-08'
