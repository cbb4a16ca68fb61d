WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), keyed AS (
    SELECT CASE WHEN user_id IS NOT NULL THEN 'user' ELSE 'device' END AS key_type,
           coalesce(CAST(user_id AS VARCHAR), device_id) AS session_key, log_id, event_ts, action, goods_id
    FROM clean
), ordered AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY key_type, session_key ORDER BY event_ts, log_id) AS prev_ts FROM keyed
), flagged AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY key_type, session_key ORDER BY event_ts, log_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
), sessions AS (
    SELECT key_type, session_key, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
           count(*) FILTER (WHERE action = 'pv') AS pv, count(DISTINCT goods_id) AS goods,
           (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds
    FROM flagged GROUP BY key_type, session_key, sid
), changes AS (
    SELECT session_start AS ts, 1 AS change FROM sessions
    UNION ALL SELECT session_end + INTERVAL 1 MICROSECOND, -1 FROM sessions
    UNION ALL SELECT unnest(generate_series(time_bucket(INTERVAL 1 DAY, session_start) + INTERVAL 1 DAY, session_end, INTERVAL 1 DAY)), 0
              FROM sessions
), instants AS (
    SELECT ts, sum(sum(change)) OVER (ORDER BY ts) AS visitors FROM changes GROUP BY ts
), ranked AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, visitors, ts,
           row_number() OVER (PARTITION BY CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY visitors DESC, ts) AS r
    FROM instants WHERE visitors > 0
)
SELECT event_date, CAST(visitors AS BIGINT) AS peak_visitors, ts AS peak_ts FROM ranked WHERE r = 1
