WITH entries AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1
), exploded AS (
    SELECT seq, arrival_time, table_name, op, unnest(row_data) AS r, generate_subscripts(row_data, 1) - 1 AS row_index
    FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db'
), changed AS (
    SELECT seq, arrival_time, table_name, op, CAST(row_index AS INTEGER) AS row_index, r.after AS after FROM exploded
), order_rows AS (
    SELECT seq, row_index, arrival_time, list_filter(after, lambda p: p.name = 'id')[-1].value AS id, list_filter(after, lambda p: p.name = 'order_status')[-1].value AS order_status,
        list_filter(after, lambda p: p.name = 'user_id')[-1].value AS user_id, list_filter(after, lambda p: p.name = 'create_time')[-1].value AS create_time
    FROM changed WHERE table_name = 'order_info' AND op = 'INSERT'
), line_rows AS (
    SELECT seq, row_index, arrival_time, list_filter(after, lambda p: p.name = 'id')[-1].value AS id, list_filter(after, lambda p: p.name = 'order_id')[-1].value AS order_id, list_filter(after, lambda p: p.name = 'sku_id')[-1].value AS sku_id,
        list_filter(after, lambda p: p.name = 'sku_name')[-1].value AS sku_name,
        CASE WHEN regexp_full_match(list_filter(after, lambda p: p.name = 'order_price')[-1].value, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(list_filter(after, lambda p: p.name = 'order_price')[-1].value AS DECIMAL(16,2)) END AS order_price
    FROM changed WHERE table_name = 'order_detail' AND op = 'INSERT'
), o AS (
    SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS create_date FROM order_rows
    WHERE id IS NOT NULL AND coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
), u AS (
    SELECT seq, row_index, arrival_time, list_filter(after, lambda p: p.name = 'id')[-1].value AS id, list_filter(after, lambda p: p.name = 'user_level')[-1].value AS user_level, list_filter(after, lambda p: p.name = 'gender')[-1].value AS gender,
        CASE WHEN regexp_full_match(list_filter(after, lambda p: p.name = 'birthday')[-1].value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(list_filter(after, lambda p: p.name = 'birthday')[-1].value, '%Y-%m-%d') AS DATE) END AS birthday
    FROM changed WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
), pairs AS (
    SELECT l.id AS order_detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price AS sku_price,
        o.order_status, o.create_time, o.create_date, o.user_id,
        greatest(l.arrival_time, o.arrival_time) AS formed
    FROM line_rows l JOIN o ON o.id = l.order_id
        AND abs(epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) <= 300000000
    WHERE l.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, l.row_index DESC, o.seq DESC, o.row_index DESC) = 1
), enriched AS (
    SELECT p.*, u.gender, u.user_level, u.birthday
    FROM pairs p LEFT JOIN u ON u.id = p.user_id AND u.arrival_time <= p.formed
    QUALIFY row_number() OVER (PARTITION BY p.order_detail_id ORDER BY u.seq DESC NULLS LAST, u.row_index DESC NULLS LAST) = 1
)
-- Sale rows: lines joined to orders arriving within 300 s, with the buyer known at that time.
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id,
    gender AS user_gender, CAST((create_date - birthday) // 365 AS INTEGER) AS user_age,
    user_level, sku_price, sku_name, create_date AS dt
FROM enriched
