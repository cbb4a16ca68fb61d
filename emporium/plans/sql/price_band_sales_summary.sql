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
), lines AS (
    SELECT o.goods_id, o.order_id, o.sku_num, o.sku_num * o.sale_price - coalesce(o.coupon_reduce, 0) AS amount,
           CASE WHEN g.price IS NULL THEN 'unknown'
                WHEN g.price < 50 THEN '0-50' WHEN g.price < 100 THEN '50-100' WHEN g.price < 200 THEN '100-200'
                WHEN g.price < 500 THEN '200-500' WHEN g.price < 1000 THEN '500-1000' ELSE '1000+' END AS price_band
    FROM order_details o JOIN facts f USING (order_id) LEFT JOIN goods g USING (goods_id)
    WHERE f.pay_ts IS NOT NULL
)
SELECT price_band, count(DISTINCT goods_id) AS goods, CAST(sum(sku_num) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS paid_amount, count(DISTINCT order_id) AS orders
FROM lines GROUP BY 1
