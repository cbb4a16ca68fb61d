WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT log_id, user_id, act, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
           CAST(recv_ts AT TIME ZONE 'UTC' AS DATE) AS load_date
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), loads AS (
    SELECT DISTINCT event_date, load_date FROM clean
)
SELECT l.event_date, l.load_date, count(*) FILTER (WHERE c.load_date = l.load_date) AS new_rows,
       count(*) FILTER (WHERE act = 'pv') AS pv, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE act = 'buy') AS buys
FROM loads l JOIN clean c ON c.event_date = l.event_date AND c.load_date <= l.load_date
GROUP BY l.event_date, l.load_date
