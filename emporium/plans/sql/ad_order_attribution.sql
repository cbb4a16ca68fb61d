WITH c AS (SELECT DISTINCT click_id, click_ts, user_id, ad_id FROM ad_log),
e AS (SELECT DISTINCT event_id, order_id, user_id, amount, event_ts FROM order_events WHERE event_type = 'pay'),
p AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1),
m AS (
    SELECT p.order_id, p.user_id, p.amount, c.ad_id FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.click_ts < p.event_ts
    QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY c.click_ts DESC NULLS LAST, c.click_id DESC) = 1
),
s AS (SELECT ad_id, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(amount) AS amount FROM m GROUP BY ad_id),
k AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id)
SELECT coalesce(k.ad_id, s.ad_id) AS ad_id, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders,
       coalesce(buyers, 0) AS buyers, coalesce(amount, 0)::DECIMAL(22, 2) AS amount
FROM k FULL JOIN s ON k.ad_id = s.ad_id
