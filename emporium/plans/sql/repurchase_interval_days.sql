WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), facts AS (
    SELECT order_id, max(user_id) AS user_id FROM ev GROUP BY order_id
), first_pay AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts FROM ev WHERE event_type = 'pay'
    ORDER BY order_id, event_ts, event_id
), paid AS (
    SELECT f.user_id, p.order_id, p.event_ts AS pay_ts FROM first_pay p JOIN facts f USING (order_id)
), pairs AS (
    SELECT user_id, pay_ts, lag(pay_ts) OVER (PARTITION BY user_id ORDER BY pay_ts, order_id) AS prev_ts FROM paid
)
SELECT CAST(floor((epoch_us(pay_ts) - epoch_us(prev_ts)) / 86400000000) AS INTEGER) AS gap_days,
       count(*) AS pairs, count(DISTINCT user_id) AS users
FROM pairs WHERE prev_ts IS NOT NULL GROUP BY 1
