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
    SELECT g.cat3_id, g.cat3_name, count(*) FILTER (WHERE c.action = 'pv') AS pv,
           count(*) FILTER (WHERE c.action = 'cart') AS cart, count(*) FILTER (WHERE c.action = 'buy') AS buy
    FROM clean c JOIN gdim g USING (goods_id) WHERE g.cat3_id IS NOT NULL AND c.action IN ('pv', 'cart', 'buy')
    GROUP BY 1, 2
), hot AS (
    SELECT cat3_id, row_number() OVER (ORDER BY pv DESC, cart DESC, buy DESC, cat3_id) AS category_rank
    FROM per ORDER BY category_rank LIMIT 10
), keyed AS (
    SELECT CASE WHEN user_id IS NOT NULL THEN 'user' ELSE 'device' END AS key_type,
           coalesce(CAST(user_id AS VARCHAR), device_id) AS session_key, log_id, event_ts, action, goods_id
    FROM clean
), ordered AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY key_type, session_key ORDER BY event_ts, log_id) AS prev_ts FROM keyed
), flagged AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY key_type, session_key ORDER BY event_ts, log_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
), views AS (
    SELECT f.key_type, f.session_key, min(f.event_ts) OVER (PARTITION BY f.key_type, f.session_key, f.sid) AS session_start,
           f.action, f.goods_id
    FROM flagged f
), per_session AS (
    SELECT h.category_rank, h.cat3_id, v.key_type, v.session_key, v.session_start, count(*) AS pv
    FROM views v JOIN gdim g USING (goods_id) JOIN hot h ON g.cat3_id = h.cat3_id
    WHERE v.action = 'pv'
    GROUP BY 1, 2, 3, 4, 5
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cat3_id ORDER BY pv DESC, key_type, session_key, session_start) AS rank
    FROM per_session
)
SELECT CAST(category_rank AS INTEGER) AS category_rank, cat3_id, CAST(rank AS INTEGER) AS rank,
       key_type, session_key, session_start, pv
FROM ranked WHERE rank <= 10
