WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), per AS (
    SELECT goods_id, user_id, min(event_ts) FILTER (WHERE action = 'fav') AS fav_ts,
           max(event_ts) FILTER (WHERE action = 'buy') AS buy_ts
    FROM clean WHERE user_id IS NOT NULL AND goods_id IS NOT NULL GROUP BY 1, 2
)
SELECT goods_id, count(*) AS fav_users, count(*) FILTER (WHERE buy_ts >= fav_ts) AS bought_after_fav,
       count(*) FILTER (WHERE buy_ts >= fav_ts) / count(*) AS fav_buy_rate
FROM per WHERE fav_ts IS NOT NULL GROUP BY 1
