WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), days AS (
    SELECT DISTINCT user_id, event_date FROM clean WHERE user_id IS NOT NULL
), dates AS (SELECT DISTINCT event_date FROM days)
SELECT d.event_date,
       count(DISTINCT a.user_id) FILTER (WHERE a.event_date = d.event_date) AS dau,
       count(DISTINCT a.user_id) FILTER (WHERE a.event_date > d.event_date - 7) AS wau,
       count(DISTINCT a.user_id) AS mau
FROM dates d JOIN days a ON a.event_date <= d.event_date AND a.event_date > d.event_date - 30
GROUP BY d.event_date
