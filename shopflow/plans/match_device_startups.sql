-- Every launch of the support device, one row per seq.
SELECT DISTINCT seq, arrival_time, mid, uid, appid, area, os, ch, type, vs, ts
FROM startup_logs WHERE mid = 'mid_77'
