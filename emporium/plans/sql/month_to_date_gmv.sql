WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), per AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS pay_date, count(*) AS pays, CAST(sum(amount) AS DECIMAL(22, 2)) AS day_amount
    FROM ev WHERE event_type = 'pay' GROUP BY 1
)
SELECT pay_date, pays, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY date_trunc('month', pay_date) ORDER BY pay_date) AS DECIMAL(22, 2)) AS mtd_amount
FROM per
