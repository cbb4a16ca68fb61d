WITH ch AS (SELECT DISTINCT change_id, op, user_id, change_ts FROM user_cdc)
SELECT CAST(change_ts AT TIME ZONE 'UTC' AS DATE) AS change_date, op, count(*) AS changes,
       count(DISTINCT user_id) AS users
FROM ch GROUP BY 1, 2
