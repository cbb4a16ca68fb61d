SELECT CAST(hour(login_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) FILTER (WHERE result = 'success') AS logins,
       count(DISTINCT CASE WHEN result = 'success' THEN user_id END) AS users,
       count(*) FILTER (WHERE result = 'fail') AS failures
FROM login_log WHERE login_ts IS NOT NULL GROUP BY 1
