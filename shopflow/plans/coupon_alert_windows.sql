WITH ev AS (
    SELECT DISTINCT seq, mid, uid, evid, itemid, ts FROM event_logs WHERE mid IS NOT NULL AND ts IS NOT NULL AND evid IN ('coupon', 'clickItem')
), w AS (
    SELECT ev.*, (CAST(floor(ts / 5000.0) AS BIGINT) - j) * 5000 AS ws FROM ev, range(6) t(j)
), g AS (
    SELECT mid, ws,
        coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
        coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
        count(DISTINCT seq) FILTER (WHERE evid = 'clickItem') AS clicks
    FROM w GROUP BY mid, ws
)
-- Every 30 s window (5 s slide) with 3+ coupon accounts and no item click.
SELECT mid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
    uids, item_ids, CAST(len(uids) AS INTEGER) AS accounts
FROM g WHERE len(uids) >= 3 AND clicks = 0
