WITH ch AS (SELECT DISTINCT * FROM user_cdc),
latest AS (SELECT DISTINCT ON (user_id) * FROM ch ORDER BY user_id, change_id DESC),
users AS (
    SELECT user_id, nick_name, gender, birthday, phone, email, user_level, province,
           change_ts AS updated_ts, change_id AS last_change_id
    FROM latest WHERE op <> 'd'
), f AS (
    SELECT NOT coalesce(regexp_full_match(phone, '[0-9]{11}'), false) AS bad_phone,
           email IS NOT NULL AND coalesce(regexp_full_match(regexp_replace(email, '^\s+|\s+$', '', 'g'), '[^@\s]+@[^@\s]*\.[^@\s]*'), false) AS email_ok,
           email, gender, birthday
    FROM users
)
SELECT count(*) AS users, count(*) FILTER (WHERE bad_phone) AS bad_phone, count(*) FILTER (WHERE NOT email_ok) AS bad_email,
       count(*) FILTER (WHERE email_ok AND email <> lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email_not_clean,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('F', 'M')) AS bad_gender,
       count(*) FILTER (WHERE birthday IS NULL) AS no_birthday
FROM f
