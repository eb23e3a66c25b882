WITH lines AS (SELECT * FROM collector_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1), parsed AS (
    SELECT seq, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM lines
)
-- Every raw line tagged startup or event from its top-level JSON type.
SELECT seq,
    CASE WHEN json_valid(trimmed) AND json_type(trimmed) = 'OBJECT' AND json_type(trimmed, '$.type') = 'VARCHAR'
              AND trimmed->>'$.type' IN ('startup', 'event') THEN trimmed->>'$.type' END AS log_type,
    line
FROM parsed
