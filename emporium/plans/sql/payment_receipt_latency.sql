WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), pays AS (
    SELECT DISTINCT ON (tx_no) tx_no, event_ts AS pay_ts, pay_channel FROM ev
    WHERE event_type = 'pay' AND tx_no IS NOT NULL ORDER BY tx_no, event_ts, event_id
), recs AS (SELECT tx_no, min(receipt_ts) AS receipt_ts FROM pay_receipts GROUP BY tx_no),
pairs AS (
    SELECT coalesce(p.pay_channel, 'unknown') AS pay_channel, (epoch_us(r.receipt_ts) - epoch_us(p.pay_ts)) / 1e6 AS seconds
    FROM pays p JOIN recs r USING (tx_no)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pay_channel ORDER BY seconds) AS k, count(*) OVER (PARTITION BY pay_channel) AS n
    FROM pairs
)
SELECT pay_channel, max(n) AS pays, min(seconds) FILTER (WHERE k * 2 >= n) AS p50_seconds,
       min(seconds) FILTER (WHERE k * 10 >= 9 * n) AS p90_seconds, max(seconds) AS max_seconds,
       avg(CASE WHEN abs(seconds) > 30 THEN 1.0 ELSE 0.0 END) AS late_share
FROM ranked GROUP BY pay_channel
