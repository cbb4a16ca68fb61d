WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), per AS (
    SELECT event_date, goods_id, count(*) AS pv FROM clean WHERE action = 'pv' GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, goods_id) AS INTEGER) AS rank FROM per
)
SELECT r.event_date, r.goods_id, r.pv, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.goods_id = r.goods_id AND p.event_date = r.event_date - 1
