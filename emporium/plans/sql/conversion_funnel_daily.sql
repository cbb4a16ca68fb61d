WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), per AS (
    SELECT event_date, user_id, bool_or(action = 'pv') AS p, bool_or(action = 'cart') AS c, bool_or(action = 'buy') AS b
    FROM clean WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, count(*) FILTER (WHERE p) AS pv_users, count(*) FILTER (WHERE p AND c) AS cart_users,
       count(*) FILTER (WHERE p AND c AND b) AS buy_users
FROM per GROUP BY event_date HAVING count(*) FILTER (WHERE p) > 0
