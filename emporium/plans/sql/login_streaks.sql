WITH ld AS (
    SELECT DISTINCT user_id, CAST(login_ts AT TIME ZONE 'UTC' AS DATE) AS login_date
    FROM login_log WHERE result = 'success' AND user_id IS NOT NULL
), runs AS (
    SELECT user_id, login_date, login_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY login_date) AS INTEGER) AS grp
    FROM ld
), streaks AS (
    SELECT user_id, min(login_date) AS run_start, max(login_date) AS run_end, CAST(count(*) AS INTEGER) AS days
    FROM runs GROUP BY user_id, grp
)
SELECT user_id, run_start AS streak_start, run_end AS streak_end, days FROM streaks WHERE days >= 3
