WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
)
SELECT goods_id, count(DISTINCT user_id) FILTER (WHERE action = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE action = 'buy') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE action = 'pv') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE action = 'buy') / count(DISTINCT user_id) FILTER (WHERE action = 'pv') END AS rate
FROM clean WHERE user_id IS NOT NULL GROUP BY goods_id
