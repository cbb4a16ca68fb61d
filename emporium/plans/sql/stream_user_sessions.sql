WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), ontime AS (
    SELECT * FROM clean WHERE epoch_us(recv_ts) - epoch_us(event_ts) <= 600000000
), ordered AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS prev_ts
    FROM ontime WHERE user_id IS NOT NULL
), flagged AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_ts, log_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action = 'pv') AS pv
FROM flagged GROUP BY user_id, sid
