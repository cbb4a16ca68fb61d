WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), per AS (
    SELECT user_id, date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute, count(*) AS n
    FROM clean WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, count(*) AS flagged_minutes, max(n) AS peak_events, arg_min(minute, (-n, minute)) AS peak_minute
FROM per WHERE n >= 30 GROUP BY user_id
