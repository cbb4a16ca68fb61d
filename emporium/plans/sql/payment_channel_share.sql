WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
)
SELECT coalesce(pay_channel, 'unknown') AS pay_channel, count(*) AS pays, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount,
       CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM ev WHERE event_type = 'pay') AS share
FROM ev WHERE event_type = 'pay' GROUP BY 1
