WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), pays AS (
    SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS pay_date,
           date_trunc('minute', event_ts AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS minute_end
    FROM ev WHERE event_type = 'pay'
), minutes AS (SELECT DISTINCT pay_date, minute_end FROM pays)
SELECT m.pay_date, m.minute_end, CAST(sum(p.amount) AS DECIMAL(22, 2)) AS gmv, count(DISTINCT p.order_id) AS paid_orders
FROM minutes m JOIN pays p ON p.pay_date = m.pay_date AND (p.event_ts AT TIME ZONE 'UTC') < m.minute_end
GROUP BY 1, 2
