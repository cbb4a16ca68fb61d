WITH clicks AS (
    SELECT DISTINCT ON (click_id) *, CAST(click_ts AT TIME ZONE 'UTC' AS DATE) AS click_date FROM ad_log
), counts AS (
    SELECT user_id, ad_id, click_date, count(*) AS clicks FROM clicks WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
), nth AS (
    SELECT user_id, ad_id, click_date, click_ts,
           row_number() OVER (PARTITION BY user_id, ad_id, click_date ORDER BY click_ts, click_id) AS k
    FROM clicks WHERE user_id IS NOT NULL
), bl AS (
    SELECT c.user_id, c.ad_id, c.click_date, c.clicks, n.click_ts AS listed_at
    FROM counts c JOIN nth n ON n.user_id = c.user_id AND n.ad_id = c.ad_id AND n.click_date = c.click_date AND n.k = 100
    WHERE c.clicks >= 100
)
SELECT * FROM bl
