WITH entries AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1
), exploded AS (
    SELECT seq, arrival_time, table_name, op, unnest(row_data) AS r, generate_subscripts(row_data, 1) - 1 AS row_index
    FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db'
), changed AS (
    SELECT seq, arrival_time, table_name, op, CAST(row_index AS INTEGER) AS row_index, r.after AS after FROM exploded
), routed AS (
    SELECT seq, row_index, arrival_time, after,
        CASE WHEN table_name = 'order_info' AND op = 'INSERT' THEN 'order'
             WHEN table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
             WHEN table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user' END AS topic
    FROM changed
)
-- One message per routed row: its after-image as a JSON object of strings, last pair wins.
SELECT seq, row_index, topic, arrival_time,
    CAST(to_json(map_from_entries(list_filter(after, lambda p, i: p.name IS NOT NULL AND NOT list_contains(list_transform(after[i + 1:], lambda q: q.name), p.name)))) AS VARCHAR) AS value
FROM routed WHERE topic IS NOT NULL
