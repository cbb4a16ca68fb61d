WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), paid AS (SELECT DISTINCT order_id FROM ev WHERE event_type = 'pay'),
baskets AS (SELECT DISTINCT order_id, goods_id FROM order_details JOIN paid USING (order_id)),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
single AS (SELECT goods_id, count(*) AS s FROM baskets GROUP BY goods_id),
pairs AS (
    SELECT a.goods_id AS antecedent, b.goods_id AS consequent, count(*) AS pair_support
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.goods_id <> b.goods_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.antecedent, p.consequent, p.pair_support, p.pair_support / sa.s AS confidence,
       (p.pair_support / sa.s) / (sb.s / (SELECT n FROM n)) AS lift
FROM pairs p JOIN single sa ON sa.goods_id = p.antecedent JOIN single sb ON sb.goods_id = p.consequent
