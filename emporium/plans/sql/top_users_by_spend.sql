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
), rfm AS (
    SELECT user_id, max(CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS last_pay_date, count(*) AS frequency,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS monetary
    FROM first_pay JOIN facts USING (order_id) GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, user_id) AS INTEGER) AS rank, user_id, monetary,
       frequency AS paid_orders
FROM rfm ORDER BY monetary DESC, user_id LIMIT 10
