WITH entries AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1
), exploded AS (
    SELECT seq, arrival_time, table_name, op, unnest(row_data) AS r, generate_subscripts(row_data, 1) - 1 AS row_index
    FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db'
), changed AS (
    SELECT seq, arrival_time, table_name, op, CAST(row_index AS INTEGER) AS row_index, r.after AS after FROM exploded
), line_rows AS (
    SELECT seq, row_index, list_filter(after, lambda p: p.name = 'id')[-1].value AS id,
        list_filter(after, lambda p: p.name = 'order_id')[-1].value AS order_id
    FROM changed WHERE table_name = 'order_detail' AND op = 'INSERT'
)
-- Order-line inserts without a line id or an order id, with the reason.
SELECT seq, row_index, id, order_id, CASE WHEN id IS NULL THEN 'no_id' ELSE 'no_order_id' END AS reason
FROM line_rows WHERE id IS NULL OR order_id IS NULL
