WITH ev AS (
    SELECT DISTINCT event_id, order_id, user_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
           amount, tx_no, pay_channel, province, event_ts
    FROM order_events
)
SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM ev
WHERE event_type IN ('create', 'pay', 'cancel', 'ship', 'receive', 'refund')
  AND (event_type NOT IN ('create', 'pay', 'refund') OR coalesce(amount >= 0, false))
  AND (event_type <> 'pay' OR tx_no IS NOT NULL)
