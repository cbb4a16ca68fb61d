WITH RECURSIVE raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT user_id, event_ts, log_id, act, goods_id FROM raw
    WHERE act IN ('cart', 'buy') AND user_id IS NOT NULL
      AND event_ts >= recv_ts - INTERVAL 10 MINUTE AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS n FROM clean
), candidates AS (  -- every cart as if it opened an hour: its last row in the hour and the first buy there
    SELECT c.user_id, c.event_ts, c.n, max(r.n) AS last_n, min(r.n) FILTER (WHERE r.act = 'buy') AS buy_n
    FROM placed c JOIN placed r ON r.user_id = c.user_id AND r.n >= c.n AND r.event_ts <= c.event_ts + INTERVAL 1 HOUR
    WHERE c.act = 'cart' GROUP BY ALL
), linked AS (
    SELECT c.*, min(x.n) AS next_n
    FROM candidates c LEFT JOIN placed x ON x.user_id = c.user_id AND x.act = 'cart' AND x.n > coalesce(c.buy_n, c.last_n)
    GROUP BY ALL
), hours AS (
    SELECT * FROM linked WHERE (user_id, n) IN (SELECT (user_id, min(n)) FROM linked GROUP BY user_id)
    UNION ALL
    SELECT l.* FROM hours h JOIN linked l ON l.user_id = h.user_id AND l.n = h.next_n
)
SELECT h.user_id, h.event_ts AS cart_ts, h.event_ts + INTERVAL 1 HOUR AS remind_ts, count(*) AS carts,
       count(DISTINCT r.goods_id) AS goods
FROM hours h JOIN placed r ON r.user_id = h.user_id AND r.n BETWEEN h.n AND h.last_n
WHERE h.buy_n IS NULL
GROUP BY h.user_id, h.event_ts
