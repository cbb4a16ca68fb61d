"""Dates and hours are UTC whatever the session time zone."""

from pyspark.sql import functions as F

from emporium.plans import web


def _collect(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hour_and_week_reports_do_not_depend_on_session_zone(spark, sf001):
    from emporium.plans import ads, dims, logins, orders

    jobs = [logins.login_hour_distribution, orders.order_hour_weekday_pattern, ads.ad_clicks_hourly,
            orders.weekly_gmv_change, dims.cohort_weekly_spend, web.web_visits_by_client_daily]
    before = [_collect(job(spark, sf001)) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [_collect(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert all(len(rows) > 0 for rows in before)
