WITH ld AS (
    SELECT DISTINCT user_id, CAST(login_ts AT TIME ZONE 'UTC' AS DATE) AS login_date
    FROM login_log WHERE result = 'success' AND user_id IS NOT NULL
), wk AS (
    SELECT DISTINCT user_id, login_date - CAST((isodow(login_date) - 1) AS INTEGER) AS week_start FROM ld
), t AS (SELECT *, lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start) AS prev FROM wk)
SELECT week_start, count(*) AS active_users, count(*) FILTER (WHERE prev IS NOT NULL AND prev < week_start - 7) AS returning_users,
       count(*) FILTER (WHERE prev IS NULL) AS new_active
FROM t GROUP BY week_start
