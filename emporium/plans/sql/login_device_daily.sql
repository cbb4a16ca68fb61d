SELECT CAST(login_ts AT TIME ZONE 'UTC' AS DATE) AS login_date, coalesce(device_type, 'unknown') AS device_type,
       count(*) AS attempts, count(*) FILTER (WHERE result = 'success') AS successes,
       count(*) FILTER (WHERE result = 'fail') AS failures,
       count(DISTINCT CASE WHEN result = 'success' THEN user_id END) AS users,
       count(*) FILTER (WHERE result = 'fail') / count(*) AS fail_rate
FROM login_log GROUP BY 1, 2
