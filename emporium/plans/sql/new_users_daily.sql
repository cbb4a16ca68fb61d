WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), firsts AS (
    SELECT user_id, min(event_date) AS first_date FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
), per AS (SELECT first_date, count(*) AS new_users FROM firsts GROUP BY first_date)
SELECT first_date, new_users, sum(new_users) OVER (ORDER BY first_date) AS total_users FROM per
