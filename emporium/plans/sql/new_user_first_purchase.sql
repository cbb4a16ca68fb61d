WITH ch AS (SELECT DISTINCT * FROM user_cdc),
ev AS (SELECT DISTINCT * FROM order_events),
regs AS (SELECT DISTINCT ON (user_id) user_id, change_ts AS registered_ts FROM ch WHERE op = 'c' ORDER BY user_id, change_id),
pays AS (SELECT user_id, min(event_ts) AS first_pay_ts FROM ev WHERE event_type = 'pay' GROUP BY user_id)
SELECT r.user_id, r.registered_ts, p.first_pay_ts,
       CAST(CAST(p.first_pay_ts AT TIME ZONE 'UTC' AS DATE) - CAST(r.registered_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_to_first_pay
FROM regs r LEFT JOIN pays p USING (user_id)
