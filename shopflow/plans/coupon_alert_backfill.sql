WITH ev AS (
    SELECT DISTINCT seq, mid, uid, evid, itemid, ts FROM event_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
), w AS (
    SELECT ev.*, (CAST(floor(ts / 5000.0) AS BIGINT) - j) * 5000 AS ws FROM ev, range(6) t(j)
), g AS (
    SELECT mid, ws,
        coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
        coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
        count(DISTINCT seq) FILTER (WHERE evid = 'clickItem') AS clicks, list(evid ORDER BY ts, seq) AS events
    FROM w GROUP BY mid, ws
), a AS (
    SELECT *, ws + 30000 - 1 AS ts, (ws + 30000 - 1) // 60000 AS period FROM g WHERE len(uids) >= 3 AND clicks = 0
)
-- Alerts at 30 s / 5 s / 3 accounts, throttled to the latest-ending window per device and minute.
SELECT mid || '_' || CAST(period AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts
FROM a QUALIFY row_number() OVER (PARTITION BY mid, period ORDER BY ws DESC) = 1
