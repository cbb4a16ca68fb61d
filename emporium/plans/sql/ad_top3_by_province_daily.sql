WITH clicks AS (
    SELECT DISTINCT ON (click_id) *, CAST(click_ts AT TIME ZONE 'UTC' AS DATE) AS click_date FROM ad_log
), listed AS (
    SELECT DISTINCT user_id FROM (
        SELECT user_id, ad_id, click_date, count(*) AS n FROM clicks WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE n >= 100
), per AS (
    SELECT click_date, coalesce(lower(regexp_replace(province, '^\s+|\s+$', '', 'g')), 'unknown') AS province,
           ad_id, count(*) AS clicks
    FROM clicks WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM listed)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rank FROM per
)
SELECT click_date, province, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM ranked WHERE rank <= 3
