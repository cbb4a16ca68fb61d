WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), rows AS (
    SELECT event_date, event_ts, log_id, user_id, CASE WHEN user_id IS NULL THEN device_id END AS guest, goods_id,
           action, CASE WHEN action = 'pv' THEN coalesce(
               json_extract_string(CASE WHEN json_valid(props) THEN props END, '$.src'), 'unknown') END AS src
    FROM clean WHERE action IN ('pv', 'cart', 'buy')
), touched AS (
    SELECT *, last_value(src IGNORE NULLS) OVER (
               PARTITION BY user_id, guest, goods_id ORDER BY event_ts, log_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS touch
    FROM rows
), attributed AS (
    SELECT event_date, CASE WHEN action = 'pv' THEN src ELSE coalesce(touch, 'none') END AS source, user_id, action
    FROM touched
)
SELECT event_date, source, count(*) FILTER (WHERE action = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (WHERE action = 'pv') AS uv,
       count(*) FILTER (WHERE action = 'cart') AS cart, count(*) FILTER (WHERE action = 'buy') AS buy
FROM attributed GROUP BY 1, 2
