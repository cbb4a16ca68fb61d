WITH t AS (
    SELECT *, lag(login_id) OVER w AS pid, lag(login_ts) OVER w AS pts, lag(result) OVER w AS pres
    FROM login_log WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY login_ts, login_id)
)
SELECT user_id, pid AS first_login_id, login_id AS second_login_id, pts AS first_fail_ts, login_ts AS second_fail_ts, ip
FROM t WHERE result = 'fail' AND pres = 'fail' AND epoch_us(login_ts) - epoch_us(pts) <= 2000000
