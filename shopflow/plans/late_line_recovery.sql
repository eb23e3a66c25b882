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
    SELECT * FROM order_rows WHERE id IS NOT NULL
), l AS (
    SELECT * FROM line_rows WHERE id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) = 1
), pairs AS (
    SELECT l.id AS order_detail_id, l.order_id,
        (epoch_us(l.arrival_time) - epoch_us(o.arrival_time)) / 1000000.0 AS gap
    FROM l JOIN o ON o.id = l.order_id
)
-- Lines whose order exists but never arrived within 300 s; signed gap to the nearest order.
SELECT order_detail_id, order_id, CAST(arg_min(gap, (abs(gap), -gap)) AS DOUBLE) AS gap_seconds
FROM pairs GROUP BY order_detail_id, order_id
HAVING min(abs(gap)) > 300
