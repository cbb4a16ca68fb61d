WITH ch AS (SELECT DISTINCT * FROM user_cdc),
latest AS (SELECT DISTINCT ON (user_id) * FROM ch ORDER BY user_id, change_id DESC),
users AS (SELECT * FROM latest WHERE op <> 'd'),
per AS (
    SELECT CASE WHEN regexp_replace(province, '^\s+|\s+$', '', 'g') <> ''
                THEN regexp_replace(province, '^\s+|\s+$', '', 'g') ELSE 'unknown' END AS province,
           CASE WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('F', 'M')
                THEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS gender,
           count(*) AS users, avg(user_level) AS avg_level
    FROM users GROUP BY 1, 2
)
SELECT province, gender, users, users / sum(users) OVER (PARTITION BY province) AS province_share, avg_level FROM per
