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
), pairs AS (
    SELECT DISTINCT o.goods_id, o.order_id, f.refunded FROM order_details o JOIN facts f USING (order_id)
    WHERE f.pay_ts IS NOT NULL
)
SELECT goods_id, count(*) AS paid_orders, count(*) FILTER (WHERE refunded) AS refunded_orders,
       count(*) FILTER (WHERE refunded) / count(*) AS rate
FROM pairs GROUP BY goods_id
