WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, event_type, amount, tx_no, pay_channel, province, event_ts
    FROM order_events
), pays AS (
    SELECT DISTINCT ON (tx_no) tx_no, order_id, event_ts AS pay_ts, amount AS pay_amount FROM ev
    WHERE event_type = 'pay' AND tx_no IS NOT NULL ORDER BY tx_no, event_ts, event_id
), recs AS (
    SELECT DISTINCT ON (tx_no) tx_no, receipt_ts, amount AS receipt_amount FROM pay_receipts ORDER BY tx_no, receipt_ts
)
SELECT coalesce(p.tx_no, r.tx_no) AS tx_no, p.order_id, p.pay_ts, r.receipt_ts, p.pay_amount, r.receipt_amount,
       CASE WHEN p.tx_no IS NOT NULL AND r.tx_no IS NOT NULL THEN
                CASE WHEN abs(epoch_us(r.receipt_ts) - epoch_us(p.pay_ts)) <= 30000000 THEN 'matched' ELSE 'late_receipt' END
            WHEN p.tx_no IS NOT NULL THEN 'pay_only' ELSE 'receipt_only' END AS status,
       CASE WHEN p.tx_no IS NOT NULL AND r.tx_no IS NOT NULL THEN p.pay_amount = r.receipt_amount END AS amount_match
FROM pays p FULL OUTER JOIN recs r ON p.tx_no = r.tx_no
