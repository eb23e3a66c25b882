WITH lines AS (SELECT * FROM collector_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1), split AS (
    SELECT seq, arrival_time, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
        string_split(regexp_replace(line, '\|+$', ''), '|') AS parts
    FROM lines
), checked AS (
    SELECT seq, arrival_time, line, parts,
        CASE WHEN line IS NULL THEN 'null_line'
             WHEN contains(line, 'start') THEN
                 CASE WHEN NOT (starts_with(trimmed, '{') AND ends_with(trimmed, '}')) THEN 'not_braced' END
             WHEN len(parts) <> 2 THEN 'part_count'
             WHEN NOT regexp_full_match(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{13}') THEN 'bad_prefix'
             WHEN NOT (starts_with(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{')
                   AND ends_with(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '}')) THEN 'bad_body'
        END AS reject_reason,
        contains(line, 'start') AS is_start
    FROM split
)
-- Every distinct agent line with its topic, server time and reject reason.
SELECT seq,
    CASE WHEN reject_reason IS NULL THEN CASE WHEN is_start THEN 'topic_start' ELSE 'topic_event' END END AS topic,
    CASE WHEN reject_reason IS NULL AND NOT is_start THEN CAST(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS server_ts,
    reject_reason, line
FROM checked
