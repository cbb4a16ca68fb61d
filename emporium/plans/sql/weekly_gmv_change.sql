WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), per AS (
    SELECT date_trunc('week', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS week_start, count(*) AS pays,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS week_amount
    FROM ev WHERE event_type = 'pay' GROUP BY 1
)
SELECT CAST(c.week_start AS DATE) AS week_start, c.pays, c.week_amount, p.week_amount AS prev_week_amount,
       CASE WHEN p.week_amount <> 0
            THEN CAST(c.week_amount - p.week_amount AS DOUBLE) / CAST(p.week_amount AS DOUBLE) END AS change_rate
FROM per c LEFT JOIN per p ON p.week_start = c.week_start - INTERVAL 7 DAY
