WITH entries AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1
), exploded AS (
    SELECT seq, arrival_time, table_name, op, unnest(row_data) AS r, generate_subscripts(row_data, 1) - 1 AS row_index
    FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db'
), changed AS (
    SELECT seq, arrival_time, table_name, op, CAST(row_index AS INTEGER) AS row_index, r.after AS after FROM exploded
), order_rows AS (
    SELECT seq, row_index, list_filter(after, lambda p: p.name = 'id')[-1].value AS id, list_filter(after, lambda p: p.name = 'create_time')[-1].value AS create_time
    FROM changed WHERE table_name = 'order_info' AND op = 'INSERT'
)
-- Order inserts that cannot be loaded, with the reason.
SELECT seq, row_index, id, create_time,
    CASE WHEN id IS NULL THEN 'no_id' ELSE 'bad_create_time' END AS reason
FROM order_rows
WHERE id IS NULL OR NOT coalesce((regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
