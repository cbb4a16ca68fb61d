WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), per AS (
    SELECT order_id,
           min(CASE WHEN event_type = 'create' THEN event_ts END) AS create_ts,
           min(CASE WHEN event_type = 'pay' THEN event_ts END) AS pay_ts,
           min(CASE WHEN event_type = 'cancel' THEN event_ts END) AS cancel_ts
    FROM ev GROUP BY order_id
)
SELECT CAST(create_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS orders,
       count(cancel_ts) AS cancelled_orders,
       count(*) FILTER (WHERE cancel_ts IS NOT NULL AND (pay_ts IS NULL OR pay_ts > cancel_ts)) AS cancelled_unpaid,
       count(pay_ts) AS paid_orders,
       count(cancel_ts) / count(*) AS cancel_rate
FROM per WHERE create_ts IS NOT NULL GROUP BY 1
