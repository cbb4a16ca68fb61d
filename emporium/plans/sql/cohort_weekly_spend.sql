WITH ch AS (SELECT DISTINCT * FROM user_cdc),
ev AS (SELECT DISTINCT * FROM order_events),
regs AS (
    SELECT user_id, CAST(date_trunc('week', CAST(change_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort_week
    FROM (SELECT DISTINCT ON (user_id) user_id, change_ts FROM ch WHERE op = 'c' ORDER BY user_id, change_id)
),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM regs GROUP BY 1),
pays AS (
    SELECT r.cohort_week, e.user_id, e.amount,
           CAST((CAST(date_trunc('week', CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) - r.cohort_week) / 7 AS INTEGER)
               AS week_offset
    FROM ev e JOIN regs r USING (user_id) WHERE e.event_type = 'pay'
),
per AS (
    SELECT cohort_week, week_offset, count(DISTINCT user_id) AS paying_users,
           CAST(sum(amount) AS DECIMAL(22, 2)) AS paid_amount
    FROM pays WHERE week_offset >= 0 GROUP BY 1, 2
)
SELECT p.cohort_week, p.week_offset, s.cohort_users, p.paying_users, p.paid_amount,
       CAST(sum(p.paid_amount) OVER (PARTITION BY p.cohort_week ORDER BY p.week_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / s.cohort_users
           AS cumulative_per_user
FROM per p JOIN sizes s USING (cohort_week)
