WITH RECURSIVE paths AS (
    SELECT category_id, 1 AS depth, category_id AS root_id, [category_id] AS path_ids,
           [regexp_replace(cat_name, '\s+$', '')] AS names
    FROM category WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, p.depth + 1, p.root_id, list_append(p.path_ids, c.category_id),
           list_append(p.names, regexp_replace(c.cat_name, '\s+$', ''))
    FROM category c JOIN paths p ON c.parent_id = p.category_id
), ev AS (SELECT DISTINCT * FROM order_events),
paid AS (SELECT DISTINCT order_id FROM ev WHERE event_type = 'pay'),
lines AS (
    SELECT g.category_id, o.sku_num, o.sku_num * o.sale_price - coalesce(o.coupon_reduce, 0) AS amt
    FROM order_details o JOIN paid USING (order_id) JOIN goods g USING (goods_id)
    WHERE g.category_id IS NOT NULL
), leaf AS (SELECT category_id, sum(sku_num) AS q, sum(amt) AS a FROM lines GROUP BY 1),
credited AS (
    SELECT unnest(p.path_ids) AS category_id, l.q, l.a FROM leaf l JOIN paths p USING (category_id)
), tot AS (SELECT category_id, sum(q) AS q, sum(a) AS a FROM credited GROUP BY 1)
SELECT c.category_id, c.cat_level, CAST(coalesce(t.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(t.a, 0) AS DECIMAL(32, 2)) AS amount
FROM category c LEFT JOIN tot t USING (category_id)
