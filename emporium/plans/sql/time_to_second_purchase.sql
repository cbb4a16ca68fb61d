WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, event_ts FROM order_events
), orders AS (
    SELECT order_id, min(user_id) AS user_id, CAST(min(event_ts) AT TIME ZONE 'UTC' AS DATE) AS paid
    FROM ev WHERE event_type = 'pay' GROUP BY order_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY paid, order_id) AS r FROM orders
), users AS (
    SELECT user_id, min(paid) AS first_paid, max(paid) FILTER (WHERE r = 2) AS second_paid FROM placed WHERE r <= 2 GROUP BY user_id
), days AS (
    SELECT second_paid IS NOT NULL AS back,
           coalesce(second_paid, (SELECT max(CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) FROM ev)) - first_paid AS n
    FROM users
), counts AS (
    SELECT CAST(d AS INTEGER) AS day_n, (SELECT count(*) FROM days WHERE n >= d) AS at_risk,
           (SELECT count(*) FROM days WHERE n = d AND back) AS returned,
           (SELECT count(*) FROM days WHERE n = d AND NOT back) AS still_waiting
    FROM (SELECT unnest(range(0, (SELECT max(n) + 1 FROM days))) AS d)
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY day_n) AS not_returned_share FROM counts
