WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), first AS (
    SELECT DISTINCT ON (user_id) user_id, event_ts, coalesce(channel, 'unknown') AS channel
    FROM clean WHERE user_id IS NOT NULL ORDER BY user_id, event_ts, log_id
), buys AS (
    SELECT user_id, min(event_ts) AS first_buy FROM clean WHERE action = 'buy' AND user_id IS NOT NULL GROUP BY 1
)
SELECT f.channel, count(*) AS new_users,
       count(*) FILTER (WHERE b.first_buy <= f.event_ts + INTERVAL 7 DAY) AS buyers_7d,
       count(b.first_buy) AS buyers_ever,
       count(*) FILTER (WHERE b.first_buy <= f.event_ts + INTERVAL 7 DAY) / count(*) AS conversion_7d
FROM first f LEFT JOIN buys b USING (user_id) GROUP BY 1
