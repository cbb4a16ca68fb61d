WITH ch AS (SELECT DISTINCT * FROM user_cdc),
h AS (SELECT *, lag(user_level) OVER (PARTITION BY user_id ORDER BY change_id) AS prev FROM ch)
SELECT CAST(change_ts AT TIME ZONE 'UTC' AS DATE) AS change_date, count(*) AS updates, count(*) FILTER (WHERE user_level > prev) AS upgrades,
       count(*) FILTER (WHERE user_level < prev) AS downgrades
FROM h WHERE op = 'u' GROUP BY 1
