WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), per AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS pay_date, coalesce(pay_channel, 'unknown') AS pay_channel,
           count(*) AS pays, count(DISTINCT user_id) AS users, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
    FROM ev WHERE event_type = 'pay' GROUP BY 1, 2
)
SELECT pay_date, pay_channel, pays, users, amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY pay_date) AS DOUBLE) AS day_share
FROM per
