WITH ch AS (SELECT DISTINCT * FROM user_cdc),
h AS (SELECT *, lead(change_ts) OVER (PARTITION BY user_id ORDER BY change_id) AS valid_to FROM ch)
SELECT user_id, change_id, nick_name, gender, birthday, phone, email, user_level, province, change_ts AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM h WHERE op <> 'd'
