WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
)
SELECT device_id, count(DISTINCT user_id) AS accounts, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clean GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
