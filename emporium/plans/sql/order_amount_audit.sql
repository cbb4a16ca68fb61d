WITH e AS (SELECT DISTINCT event_id, order_id, event_type, amount, event_ts FROM order_events),
ev AS (
    SELECT order_id, first(amount ORDER BY event_ts, event_id) FILTER (event_type = 'create') AS order_amount,
           first(amount ORDER BY event_ts, event_id) FILTER (event_type = 'pay') AS paid_amount
    FROM e GROUP BY order_id
),
l AS (
    SELECT order_id, CASE WHEN count(*) = count(sale_price)
                          THEN sum(sku_num * sale_price - coalesce(coupon_reduce, 0)) END::DECIMAL(32, 2) AS line_total
    FROM order_details GROUP BY order_id
),
j AS (
    SELECT coalesce(l.order_id, ev.order_id) AS order_id, l.order_id IS NOT NULL AS has_lines,
           ev.order_id IS NOT NULL AS has_events, line_total, order_amount, paid_amount,
           line_total = order_amount AS lines_match, paid_amount = order_amount AS paid_match
    FROM l FULL JOIN ev ON l.order_id = ev.order_id
)
SELECT * FROM j WHERE NOT has_lines OR NOT has_events OR NOT lines_match OR NOT paid_match
