WITH lines AS (SELECT * FROM collector_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1), parsed AS (
    SELECT seq, arrival_time, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM lines
)
-- Accepted JSON logs stamped with the arrival time (epoch ms) and routed by type.
SELECT seq,
    CASE WHEN json_type(trimmed, '$.type') = 'VARCHAR' AND trimmed->>'$.type' = 'startup' THEN 'startup' ELSE 'event' END AS topic,
    CAST(json_merge_patch(trimmed, json_object('ts', epoch_ms(arrival_time))) AS VARCHAR) AS value,
    CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM parsed
WHERE json_valid(trimmed) AND json_type(trimmed) = 'OBJECT'
