SELECT DISTINCT ON (log_id) log_id, user_id, device_id, goods_id, category_id, action, event_ts, recv_ts, channel, ip, props
FROM behavior_log
