WITH ch AS (SELECT DISTINCT * FROM user_cdc),
latest AS (SELECT DISTINCT ON (user_id) * FROM ch ORDER BY user_id, change_id DESC),
per AS (SELECT user_level, count(*) AS users FROM latest WHERE op <> 'd' GROUP BY 1)
SELECT user_level, users, users / sum(users) OVER () AS share FROM per
