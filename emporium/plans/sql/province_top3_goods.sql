WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), views AS (
    SELECT goods_id, CASE WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
               AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
          THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
               + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
    FROM clean WHERE action = 'pv'
), per_city AS (
    SELECT r.province, v.goods_id, r.city, count(*) AS v
    FROM views v JOIN ip_ranges r ON v.n BETWEEN r.ip_start AND r.ip_end
    GROUP BY 1, 2, 3
), totals AS (
    SELECT province, goods_id, sum(v) AS views,
           row_number() OVER (PARTITION BY province ORDER BY sum(v) DESC, goods_id) AS rank
    FROM per_city GROUP BY 1, 2
), cities AS (
    SELECT *, row_number() OVER (PARTITION BY province, goods_id ORDER BY v DESC, city) AS cr FROM per_city
)
SELECT t.province, CAST(t.rank AS INTEGER) AS rank, t.goods_id, CAST(t.views AS BIGINT) AS views,
       c1.city AS city1, c1.v / t.views AS city1_share, c2.city AS city2, c2.v / t.views AS city2_share,
       (t.views - c1.v - coalesce(c2.v, 0)) / t.views AS other_share
FROM totals t
JOIN cities c1 ON c1.province = t.province AND c1.goods_id = t.goods_id AND c1.cr = 1
LEFT JOIN cities c2 ON c2.province = t.province AND c2.goods_id = t.goods_id AND c2.cr = 2
WHERE t.rank <= 3
