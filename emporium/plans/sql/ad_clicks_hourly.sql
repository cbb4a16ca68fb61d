WITH clicks AS (
    SELECT DISTINCT click_id, click_ts, user_id, ad_id, province, city FROM ad_log
)
SELECT date_trunc('hour', click_ts AT TIME ZONE 'UTC') AS hour_start, ad_id, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE user_id IS NULL) AS guest_clicks
FROM clicks GROUP BY 1, 2
