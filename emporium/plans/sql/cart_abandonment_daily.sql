WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), per AS (
    SELECT event_date, user_id, bool_or(action = 'cart') AS c, bool_or(action = 'buy') AS b,
           count(DISTINCT goods_id) FILTER (WHERE action = 'cart') AS g
    FROM clean WHERE user_id IS NOT NULL AND action IN ('cart', 'buy') GROUP BY 1, 2
)
SELECT event_date, count(*) FILTER (WHERE NOT b) AS abandoning_users,
       CAST(coalesce(sum(g) FILTER (WHERE NOT b), 0) AS BIGINT) AS carted_goods, count(*) AS cart_users,
       count(*) FILTER (WHERE NOT b) / count(*) AS abandon_rate
FROM per WHERE c GROUP BY event_date
