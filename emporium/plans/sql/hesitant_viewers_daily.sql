WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
)
SELECT event_date, user_id, goods_id, count(*) FILTER (WHERE action = 'pv') AS views,
       min(event_ts) FILTER (WHERE action = 'pv') AS first_view, max(event_ts) FILTER (WHERE action = 'pv') AS last_view
FROM clean WHERE user_id IS NOT NULL AND goods_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE action = 'pv') >= 3 AND count(*) FILTER (WHERE action IN ('cart', 'buy')) = 0
