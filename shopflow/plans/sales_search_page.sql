WITH m AS (
    SELECT * FROM sales_daycount
    WHERE dt = DATE '2024-03-08' AND contains(lower(sku_name), 'watch')
)
-- The first 20 matches of 'watch' on 2024-03-08 in the fixed order.
SELECT * FROM m ORDER BY user_id ASC NULLS FIRST, sku_id ASC NULLS FIRST, user_gender ASC NULLS FIRST, user_age ASC NULLS FIRST, user_level ASC NULLS FIRST, sku_price ASC NULLS FIRST, sku_name ASC NULLS FIRST, sku_tm_id ASC NULLS FIRST, sku_category1_id ASC NULLS FIRST, sku_category2_id ASC NULLS FIRST, sku_category3_id ASC NULLS FIRST, sku_category1_name ASC NULLS FIRST, sku_category2_name ASC NULLS FIRST, sku_category3_name ASC NULLS FIRST, spu_id ASC NULLS FIRST, sku_num ASC NULLS FIRST, order_count ASC NULLS FIRST, order_amount ASC NULLS FIRST, dt ASC NULLS FIRST
LIMIT 20
