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
), w AS (
    SELECT coalesce(channel, 'unknown') AS channel, action,
           time_bucket(INTERVAL 10 MINUTE, event_ts AT TIME ZONE 'UTC') - INTERVAL 10 MINUTE * k AS window_start
    FROM ontime, range(0, 6) t(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, channel, action, count(*) AS events
FROM w GROUP BY window_start, channel, action
