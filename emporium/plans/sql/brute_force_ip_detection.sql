SELECT ip, CAST(login_ts AT TIME ZONE 'UTC' AS DATE) AS login_date, count(DISTINCT user_id) AS accounts, count(*) AS fails,
       min(login_ts) AS first_ts, max(login_ts) AS last_ts
FROM login_log WHERE result = 'fail' GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 3
