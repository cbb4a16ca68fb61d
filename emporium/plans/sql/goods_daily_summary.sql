WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), ev AS (SELECT DISTINCT * FROM order_events),
pd AS (SELECT order_id, CAST(min(event_ts) AT TIME ZONE 'UTC' AS DATE) AS d FROM ev WHERE event_type = 'pay' GROUP BY order_id),
rows AS (
    SELECT goods_id, event_date AS d, action, user_id, NULL::BIGINT AS qty, NULL::DECIMAL(22,2) AS amt FROM clean
    UNION ALL
    SELECT o.goods_id, pd.d, NULL, NULL, o.sku_num, o.sku_num * o.sale_price - coalesce(o.coupon_reduce, 0)
    FROM order_details o JOIN pd USING (order_id)
)
SELECT goods_id, d AS summary_date, count(*) FILTER (WHERE action = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (WHERE action = 'pv') AS visitors, count(*) FILTER (WHERE action = 'cart') AS carts,
       count(*) FILTER (WHERE action = 'buy') AS buys, CAST(coalesce(sum(qty), 0) AS BIGINT) AS paid_qty,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(32, 2)) AS paid_amount
FROM rows GROUP BY 1, 2
