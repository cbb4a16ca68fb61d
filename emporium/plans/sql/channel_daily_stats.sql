WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
)
SELECT event_date, coalesce(channel, 'unknown') AS channel, count(DISTINCT user_id) AS users,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE action = 'pv') AS pv,
       count(*) FILTER (WHERE action = 'buy') AS buys
FROM clean GROUP BY 1, 2
