WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), facts AS (
    SELECT order_id, max(user_id) AS user_id,
           min(CASE WHEN event_type = 'create' THEN event_ts END) AS create_ts,
           min(CASE WHEN event_type = 'pay' THEN event_ts END) AS pay_ts,
           bool_or(event_type = 'refund') AS refunded
    FROM ev GROUP BY order_id
), first_create AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, amount, province FROM ev WHERE event_type = 'create'
    ORDER BY order_id, event_ts, event_id
), first_pay AS (
    SELECT DISTINCT ON (order_id) order_id, event_ts, amount, pay_channel FROM ev WHERE event_type = 'pay'
    ORDER BY order_id, event_ts, event_id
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
), wide AS (
    SELECT o.*, f.user_id, f.pay_ts, g.cat1_id, CAST(o.create_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
           CAST(o.sku_num * o.sale_price - coalesce(o.coupon_reduce, 0) AS DECIMAL(22, 2)) AS line_amount
    FROM order_details o LEFT JOIN facts f USING (order_id) LEFT JOIN gdim g USING (goods_id)
)
SELECT order_date, cat1_id, count(*) AS lines, sum(sku_num) AS quantity, CAST(sum(line_amount) AS DECIMAL(32, 2)) AS amount,
       count(DISTINCT user_id) AS buyers
FROM wide WHERE pay_ts IS NOT NULL GROUP BY 1, 2
