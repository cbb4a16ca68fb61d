WITH ok AS (
    SELECT user_id, CAST(login_ts AT TIME ZONE 'UTC' AS DATE) AS dt FROM login_log WHERE result = 'success' AND user_id IS NOT NULL
), per AS (SELECT user_id, min(dt) AS only_date, max(dt) AS last, count(*) AS logins FROM ok GROUP BY user_id)
SELECT user_id, only_date, logins FROM per
WHERE only_date = last AND only_date <= (SELECT max(CAST(login_ts AT TIME ZONE 'UTC' AS DATE)) FROM login_log) - 7
