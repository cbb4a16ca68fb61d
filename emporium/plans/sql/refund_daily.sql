WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
)
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS refund_date, count(*) AS refunds,
       count(DISTINCT order_id) AS refunded_orders, CAST(sum(amount) AS DECIMAL(22, 2)) AS refund_amount
FROM ev WHERE event_type = 'refund' GROUP BY 1
