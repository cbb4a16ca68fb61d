WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), bounds AS (
    SELECT min(epoch_us(event_ts)) AS s, max(epoch_us(event_ts)) AS e FROM clean
), fresh AS (
    SELECT goods_id, on_shelf_ts FROM goods, bounds WHERE epoch_us(on_shelf_ts) >= bounds.s
), per AS (
    SELECT f.goods_id, count(*) FILTER (WHERE c.action = 'pv') AS views_7d,
           count(DISTINCT CASE WHEN c.action = 'pv' THEN c.device_id END) AS visitors_7d,
           count(DISTINCT CASE WHEN c.action = 'buy' THEN c.user_id END) AS buyers_7d
    FROM fresh f JOIN clean c ON c.goods_id = f.goods_id
    WHERE c.action IN ('pv', 'buy') AND epoch_us(c.event_ts) >= epoch_us(f.on_shelf_ts)
      AND epoch_us(c.event_ts) < epoch_us(f.on_shelf_ts) + 7 * 86400000000
    GROUP BY 1
)
SELECT f.goods_id, f.on_shelf_ts, CAST(coalesce(p.views_7d, 0) AS BIGINT) AS views_7d,
       CAST(coalesce(p.visitors_7d, 0) AS BIGINT) AS visitors_7d, CAST(coalesce(p.buyers_7d, 0) AS BIGINT) AS buyers_7d,
       epoch_us(f.on_shelf_ts) + 7 * 86400000000 <= (SELECT e FROM bounds) AS full_week
FROM fresh f LEFT JOIN per p USING (goods_id)
