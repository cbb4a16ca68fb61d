WITH ch AS (SELECT DISTINCT * FROM user_cdc),
latest AS (SELECT DISTINCT ON (user_id) * FROM ch ORDER BY user_id, change_id DESC),
users AS (
    SELECT user_id, nick_name, gender, birthday, phone, email, user_level, province,
           change_ts AS updated_ts, change_id AS last_change_id
    FROM latest WHERE op <> 'd'
), raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), cat AS (
    SELECT category_id, parent_id, regexp_replace(cat_name, '\s+$', '') AS name FROM category
), gdim AS (
    SELECT g.goods_id, g.goods_name, g.brand, g.price, g.status,
           c3.category_id AS cat3_id, c3.name AS cat3_name, c2.category_id AS cat2_id, c2.name AS cat2_name,
           c1.category_id AS cat1_id, c1.name AS cat1_name
    FROM goods g
    LEFT JOIN cat c3 ON g.category_id = c3.category_id
    LEFT JOIN cat c2 ON c3.parent_id = c2.category_id
    LEFT JOIN cat c1 ON c2.parent_id = c1.category_id
),
ev AS (SELECT DISTINCT * FROM order_events),
fp AS (SELECT DISTINCT ON (order_id) order_id, user_id, amount FROM ev WHERE event_type = 'pay' ORDER BY order_id, event_ts, event_id),
spend AS (SELECT user_id, sum(amount) AS paid FROM fp GROUP BY user_id),
views AS (
    SELECT c.user_id, g.cat1_id, count(*) AS n FROM clean c JOIN gdim g USING (goods_id)
    WHERE c.action = 'pv' AND c.user_id IS NOT NULL AND g.cat1_id IS NOT NULL GROUP BY 1, 2
), fav AS (SELECT DISTINCT ON (user_id) user_id, cat1_id FROM views ORDER BY user_id, n DESC, cat1_id)
SELECT u.user_id,
       CASE WHEN upper(regexp_replace(u.gender, '^\s+|\s+$', '', 'g')) IN ('F', 'M')
            THEN upper(regexp_replace(u.gender, '^\s+|\s+$', '', 'g')) ELSE 'U' END AS gender,
       CAST(date_part('year', DATE '2026-04-27') - date_part('year', u.birthday)
            - CASE WHEN (date_part('month', u.birthday), date_part('day', u.birthday)) > (4, 27) THEN 1 ELSE 0 END AS INTEGER) AS age,
       u.user_level, u.province, f.cat1_id AS fav_cat1_id, CAST(coalesce(s.paid, 0) AS DECIMAL(22, 2)) AS paid_amount
FROM users u LEFT JOIN fav f USING (user_id) LEFT JOIN spend s USING (user_id)
