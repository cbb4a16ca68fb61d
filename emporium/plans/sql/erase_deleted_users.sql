WITH deleted AS (
    SELECT user_id FROM user_cdc GROUP BY user_id HAVING arg_max(op, change_id) = 'd'
)
SELECT user_id, (SELECT count(*) FROM user_cdc t WHERE t.user_id = d.user_id) AS change_rows,
       (SELECT count(*) FROM behavior_log t WHERE t.user_id = d.user_id) AS behavior_rows,
       (SELECT count(*) FROM login_log t WHERE t.user_id = d.user_id) AS login_rows,
       (SELECT count(*) FROM ad_log t WHERE t.user_id = d.user_id) AS ad_rows,
       (SELECT count(*) FROM category_clicks t WHERE t.user_id = d.user_id) AS category_rows
FROM deleted d
