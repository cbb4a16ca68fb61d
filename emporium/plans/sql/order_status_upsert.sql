WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), last AS (
    SELECT DISTINCT ON (order_id) order_id, event_type AS status, event_ts AS status_ts FROM ev
    ORDER BY order_id, event_ts DESC, event_id DESC
), firstpay AS (
    SELECT DISTINCT ON (order_id) order_id, amount FROM ev WHERE event_type = 'pay' ORDER BY order_id, event_ts, event_id
), agg AS (
    SELECT order_id, max(user_id) AS user_id,
           min(event_ts) FILTER (WHERE event_type = 'create') AS create_ts,
           min(event_ts) FILTER (WHERE event_type = 'pay') AS pay_ts,
           min(event_ts) FILTER (WHERE event_type = 'cancel') AS cancel_ts,
           min(event_ts) FILTER (WHERE event_type = 'ship') AS ship_ts,
           min(event_ts) FILTER (WHERE event_type = 'receive') AS receive_ts,
           min(event_ts) FILTER (WHERE event_type = 'refund') AS refund_ts
    FROM ev GROUP BY order_id
)
SELECT a.order_id, a.user_id, l.status, l.status_ts, a.create_ts, a.pay_ts, a.cancel_ts, a.ship_ts, a.receive_ts,
       a.refund_ts, p.amount AS paid_amount
FROM agg a JOIN last l USING (order_id) LEFT JOIN firstpay p USING (order_id)
