SELECT CAST(create_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE coupon_reduce IS NOT NULL) AS coupon_orders,
       CAST(coalesce(sum(coupon_reduce), 0) AS DECIMAL(20, 2)) AS coupon_total,
       count(DISTINCT order_id) FILTER (WHERE coupon_reduce IS NOT NULL) / count(DISTINCT order_id) AS coupon_share
FROM order_details GROUP BY 1
