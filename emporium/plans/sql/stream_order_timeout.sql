WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), f AS (
    SELECT order_id, max(user_id) AS user_id,
           min(event_ts) FILTER (WHERE event_type = 'create') AS create_ts,
           min(event_ts) FILTER (WHERE event_type = 'pay') AS pay_ts
    FROM ev WHERE event_type IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id, user_id, create_ts, pay_ts, create_ts + INTERVAL 15 MINUTE AS deadline,
       CASE WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts IS NOT NULL AND pay_ts >= create_ts AND pay_ts <= create_ts + INTERVAL 15 MINUTE THEN 'paid'
            ELSE 'timeout' END AS outcome
FROM f
