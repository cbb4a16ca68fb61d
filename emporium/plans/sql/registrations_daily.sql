WITH ch AS (SELECT DISTINCT * FROM user_cdc)
SELECT CAST(change_ts AT TIME ZONE 'UTC' AS DATE) AS change_date, count(DISTINCT user_id) FILTER (WHERE op = 'c') AS registered,
       count(DISTINCT user_id) FILTER (WHERE op = 'd') AS deleted
FROM ch WHERE op IN ('c', 'd') GROUP BY 1
