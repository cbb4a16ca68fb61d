WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), facts AS (
    SELECT order_id, max(user_id) AS user_id,
           min(CASE WHEN event_type = 'create' THEN event_ts END) AS create_ts,
           min(CASE WHEN event_type = 'pay' THEN event_ts END) AS pay_ts,
           bool_or(event_type = 'refund') AS refunded
    FROM ev GROUP BY order_id
), first_create AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, amount, province FROM ev WHERE event_type = 'create'
    ORDER BY order_id, event_ts, event_id
), first_pay AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, amount, pay_channel FROM ev WHERE event_type = 'pay'
    ORDER BY order_id, event_ts, event_id
)
SELECT CAST(c.event_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, coalesce(c.province, 'unknown') AS province, count(*) AS orders,
       CAST(sum(c.amount) AS DECIMAL(22, 2)) AS order_amount, count(p.order_id) AS paid_orders,
       CAST(sum(p.amount) AS DECIMAL(22, 2)) AS paid_amount
FROM first_create c LEFT JOIN first_pay p USING (order_id) GROUP BY 1, 2
