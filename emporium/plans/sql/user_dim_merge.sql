WITH ch AS (SELECT DISTINCT * FROM user_cdc),
latest AS (SELECT DISTINCT ON (user_id) * FROM ch ORDER BY user_id, change_id DESC),
users AS (
    SELECT user_id, nick_name, gender, birthday, phone, email, user_level, province,
           change_ts AS updated_ts, change_id AS last_change_id
    FROM latest WHERE op <> 'd'
)
SELECT * FROM users
