WITH entries AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1
), exploded AS (
    SELECT seq, arrival_time, table_name, op, unnest(row_data) AS r, generate_subscripts(row_data, 1) - 1 AS row_index
    FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db'
), changed AS (
    SELECT seq, arrival_time, table_name, op, CAST(row_index AS INTEGER) AS row_index, r.after AS after FROM exploded
), order_rows AS (
    SELECT seq, row_index, arrival_time,
        list_filter(after, lambda p: p.name = 'id')[-1].value AS id,
        list_filter(after, lambda p: p.name = 'province_id')[-1].value AS province_id,
        list_filter(after, lambda p: p.name = 'consignee')[-1].value AS consignee,
        list_filter(after, lambda p: p.name = 'order_comment')[-1].value AS order_comment,
        list_filter(after, lambda p: p.name = 'consignee_tel')[-1].value AS consignee_tel,
        list_filter(after, lambda p: p.name = 'order_status')[-1].value AS order_status,
        list_filter(after, lambda p: p.name = 'payment_way')[-1].value AS payment_way,
        list_filter(after, lambda p: p.name = 'user_id')[-1].value AS user_id,
        list_filter(after, lambda p: p.name = 'img_url')[-1].value AS img_url,
        list_filter(after, lambda p: p.name = 'total_amount')[-1].value AS total_amount,
        list_filter(after, lambda p: p.name = 'expire_time')[-1].value AS expire_time,
        list_filter(after, lambda p: p.name = 'delivery_address')[-1].value AS delivery_address,
        list_filter(after, lambda p: p.name = 'create_time')[-1].value AS create_time,
        list_filter(after, lambda p: p.name = 'operate_time')[-1].value AS operate_time,
        list_filter(after, lambda p: p.name = 'tracking_no')[-1].value AS tracking_no,
        list_filter(after, lambda p: p.name = 'parent_order_id')[-1].value AS parent_order_id,
        list_filter(after, lambda p: p.name = 'out_trade_no')[-1].value AS out_trade_no,
        list_filter(after, lambda p: p.name = 'trade_body')[-1].value AS trade_body
    FROM changed WHERE table_name = 'order_info' AND op = 'INSERT'
), valid_orders AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(total_amount AS DECIMAL(16,2)) END AS total_amount),
        CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
    FROM order_rows WHERE id IS NOT NULL AND coalesce((regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
), orders AS (
    SELECT * FROM valid_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) = 1
), usable AS (
    SELECT mid, DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER) AS log_date
    FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
), first_day AS (SELECT mid, min(log_date) AS d FROM usable GROUP BY mid)
-- The three headline numbers of 2024-03-08.
SELECT 'dau' AS id, 'Daily active devices' AS name, CAST(count(DISTINCT mid) AS DOUBLE) AS value FROM usable WHERE log_date = DATE '2024-03-08'
UNION ALL
SELECT 'new_mid', 'New devices', CAST(count(*) AS DOUBLE) FROM first_day WHERE d = DATE '2024-03-08'
UNION ALL
SELECT 'order_amount', 'Ordered amount', CAST(sum(total_amount) AS DOUBLE) FROM orders WHERE create_date = DATE '2024-03-08'
