WITH raw AS (
    SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM behavior_log
), clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, act AS action, event_ts, recv_ts,
           CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, channel, ip, props
    FROM raw
    WHERE act IN ('pv', 'fav', 'cart', 'buy')
      AND event_ts >= recv_ts - INTERVAL 7 DAY AND event_ts <= recv_ts + INTERVAL 1 MINUTE
), firsts AS (
    SELECT user_id, min(event_date) AS first_date FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
), active AS (
    SELECT DISTINCT user_id, event_date FROM clean WHERE user_id IS NOT NULL
), cohorts AS (SELECT first_date AS cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1),
ns AS (SELECT unnest([1, 3, 7, 14]) AS day_n),
grid AS (
    SELECT c.cohort_date, n.day_n, c.cohort_size FROM cohorts c, ns n
    WHERE c.cohort_date + n.day_n <= (SELECT max(event_date) FROM clean)
), ret AS (
    SELECT f.first_date AS cohort_date, a.event_date - f.first_date AS day_n, count(*) AS retained
    FROM firsts f JOIN active a USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_date, CAST(g.day_n AS INTEGER) AS day_n, g.cohort_size, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN ret r ON r.cohort_date = g.cohort_date AND r.day_n = g.day_n
