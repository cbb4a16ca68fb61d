WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), first_create AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, amount FROM ev WHERE event_type = 'create'
    ORDER BY order_id, event_ts, event_id
)
SELECT CAST(isodow(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(22, 2)) AS order_amount
FROM first_create GROUP BY 1, 2
