WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), ev AS (SELECT DISTINCT * FROM order_events),
rows AS (
    SELECT user_id, event_date AS d, action, goods_id, NULL AS result, NULL AS event_type, NULL::DECIMAL(12,2) AS amount
    FROM clean WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, CAST(login_ts AT TIME ZONE 'UTC' AS DATE), NULL, NULL, result, NULL, NULL FROM login_log WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE), NULL, NULL, NULL, event_type, amount FROM ev
)
SELECT user_id, d AS summary_date, count(*) FILTER (WHERE action = 'pv') AS pv, count(*) FILTER (WHERE action = 'fav') AS fav,
       count(*) FILTER (WHERE action = 'cart') AS cart, count(*) FILTER (WHERE action = 'buy') AS buy,
       count(DISTINCT goods_id) AS goods, count(*) FILTER (WHERE result = 'success') AS logins,
       count(*) FILTER (WHERE result = 'fail') AS failed_logins, count(*) FILTER (WHERE event_type = 'create') AS orders,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'pay'), 0) AS DECIMAL(22, 2)) AS paid_amount
FROM rows GROUP BY 1, 2
