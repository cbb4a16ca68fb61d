WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
)
SELECT CAST(floor(amount / 100) * 100 AS DECIMAL(12, 2)) AS band_low,
       CAST(floor(amount / 100) * 100 + 100 AS DECIMAL(12, 2)) AS band_high,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM ev WHERE event_type = 'create' AND amount IS NOT NULL GROUP BY 1, 2
