WITH raw AS (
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
), per AS (
    SELECT c.event_date, g.cat1_id, c.goods_id, count(*) AS pv
    FROM clean c JOIN gdim g USING (goods_id) WHERE c.action = 'pv' AND g.cat1_id IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, cat1_id ORDER BY pv DESC, goods_id) AS rank FROM per
)
SELECT event_date, cat1_id, CAST(rank AS INTEGER) AS rank, goods_id, pv FROM ranked WHERE rank <= 3
