WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), pays AS (
    SELECT DISTINCT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS pay_date FROM ev WHERE event_type = 'pay'
), firsts AS (SELECT user_id, min(pay_date) AS f FROM pays GROUP BY user_id)
SELECT p.pay_date, count(*) AS buyers, count(*) FILTER (WHERE p.pay_date = f.f) AS new_buyers,
       count(*) - count(*) FILTER (WHERE p.pay_date = f.f) AS returning_buyers
FROM pays p JOIN firsts f USING (user_id) GROUP BY p.pay_date
