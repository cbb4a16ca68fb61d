WITH clicks AS (
    SELECT DISTINCT click_id, user_id, ad_id, click_ts FROM ad_log
), orders AS (
    SELECT order_id, user_id, event_ts AS order_ts, amount FROM order_events WHERE event_type = 'create'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1
)
SELECT c.click_id, c.user_id, c.ad_id, c.click_ts, o.order_id, o.order_ts, o.amount
FROM clicks c LEFT JOIN orders o
  ON o.user_id = c.user_id AND o.order_ts >= c.click_ts AND o.order_ts <= c.click_ts + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.click_id ORDER BY o.order_ts, o.order_id) = 1
