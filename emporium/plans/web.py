"""Web server log jobs: parsing, traffic reports, visits and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import utc_date, utc_hour
from emporium.functions.web import client_type, ipv4_number, is_page_view, referer_domain, route, url_path
from emporium.operators.interval_join import range_lookup
from emporium.operators.page_rank import page_rank
from emporium.operators.percentiles import exact_percentiles
from emporium.operators.ranking import top_n
from emporium.operators.sessions import assign_sessions, summarise_sessions
from emporium.plans.tables import write_by_date
from emporium.session import new_run_dir, stored
from emporium.sources.access_log import access_quarantine, parse_access_lines
from emporium.sources.tables import read_table, spread_small_input


def raw_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_input(read_table(spark, folder, "access_log"))


def parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_lines(raw_access_lines(spark, folder))


def page_views(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_page_view(F.col("method"), F.col("status"), F.col("path")))


def write_parsed_requests(raw: DataFrame, out: str) -> tuple[str, str]:
    """Write parsed rows partitioned by UTC request date and the quarantine beside them."""
    parsed = parse_access_lines(raw).withColumn("req_date", utc_date("req_ts"))
    write_by_date(parsed, f"{out}/requests", "req_date")
    access_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return f"{out}/requests", f"{out}/quarantine"


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request table, written by date with unparsable lines set aside."""
    out = new_run_dir(spark, "parse_access_log")
    requests, _ = write_parsed_requests(raw_access_lines(spark, folder), out)
    from emporium.sources.access_log import PARSED_COLUMNS
    return spark.read.parquet(requests).select(*PARSED_COLUMNS)


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    pv = is_page_view(F.col("method"), F.col("status"), F.col("path"))
    return (parsed.groupBy(utc_hour("req_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(pv, 1)).alias("page_views"),
                 F.count_distinct(F.when(pv, F.col("ip"))).alias("uv")))


def access_pv_uv_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, page views and distinct visitor addresses per UTC hour."""
    return hourly_traffic(parsed_requests(spark, folder))


def status_daily(parsed: DataFrame) -> DataFrame:
    per = parsed.groupBy(utc_date("req_ts").alias("req_date"), "status").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("req_date")
    return per.withColumn("share", F.col("requests") / F.sum("requests").over(w))


def access_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC date and status code with each code's share of the day."""
    return status_daily(parsed_requests(spark, folder))


def most_viewed_urls(parsed: DataFrame, n: int = 10) -> DataFrame:
    per = (page_views(parsed).groupBy(url_path("path").alias("url"))
           .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("ip").alias("visitors")))
    ranked = top_n(per, [F.col("page_views").desc(), F.col("url")], n)
    return ranked.select(F.col("rank").cast("int"), "url", "page_views", "visitors")


def top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed pages (path without query string)."""
    return most_viewed_urls(parsed_requests(spark, folder))


def busiest_ips(parsed: DataFrame, n: int = 10) -> DataFrame:
    per = parsed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_agent").alias("agents"),
        F.count_distinct(utc_date("req_ts")).alias("active_days"))
    total = parsed.agg(F.count(F.lit(1))).scalar()
    ranked = top_n(per, [F.col("requests").desc(), F.col("ip")], n)
    return ranked.select(F.col("rank").cast("int"), "ip", "requests",
                         (F.col("requests") / total).alias("share"), "agents", "active_days")


def top_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten addresses sending the most requests, with their share and spread."""
    return busiest_ips(parsed_requests(spark, folder))


def locate_requests(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    pts = parsed.select("line_id", "ip", "req_ts", ipv4_number("ip").alias("_ipn"))
    located = range_lookup(pts, "_ipn", ip_ranges.select("ip_start", "ip_end", "province", "city", "isp"),
                           "ip_start", "ip_end")
    return located.select("line_id", "ip", "req_ts", "province", "city", "isp")


def ip_location_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Province, city and ISP of each parsed request from the IP range table."""
    return locate_requests(parsed_requests(spark, folder), read_table(spark, folder, "ip_ranges"))


def requests_by_province(located: DataFrame) -> DataFrame:
    return (located.groupBy(F.coalesce("province", F.lit("unknown")).alias("province"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips"),
                 F.count_distinct("city").alias("cities")))


def access_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, addresses and cities per province of the client address."""
    return requests_by_province(ip_location_enrich(spark, folder))


def requests_by_isp(located: DataFrame) -> DataFrame:
    """Requests, addresses and provinces per ISP of the client address, with the share of all requests.

    Addresses outside every range count as 'unknown'. The share divides by a
    total taken over the per-ISP rows (a few dozen), not over the requests.
    """
    per = (located.groupBy(F.coalesce("isp", F.lit("unknown")).alias("isp"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips"),
                F.count_distinct("province").alias("provinces")))
    return per.withColumn("request_share", F.col("requests") / F.sum("requests").over(Window.partitionBy()))


def access_by_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Which network operators the site's traffic comes through."""
    return requests_by_isp(ip_location_enrich(spark, folder))


def latency_percentiles(parsed: DataFrame) -> DataFrame:
    per = exact_percentiles(parsed.select(route("path").alias("route"), "req_seconds"), ["route"],
                            "req_seconds", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                            count_col="requests", max_col="max_seconds")
    return per.select("route", "requests", "p50", "p95", "p99", "max_seconds")


def request_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p50/p95/p99/max request time per route template."""
    return latency_percentiles(parsed_requests(spark, folder))


def approx_latency(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """percentile_approx keeps a bounded summary per route; rank error <= requests/accuracy."""
    q = F.percentile_approx("req_seconds", [0.5, 0.95, 0.99], accuracy)
    return (parsed.groupBy(route("path").alias("route"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("route", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency quantiles per route within 1 % rank error."""
    return approx_latency(parsed_requests(spark, folder))


def approx_hourly_ips(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (parsed.groupBy(utc_hour("req_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("ip", rsd).cast("double").alias("ip_estimate")))


def approx_distinct_ips_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per hour."""
    return approx_hourly_ips(parsed_requests(spark, folder))


def not_found_routes(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The n route templates answered 404 most often, with the addresses and referring
    requests hitting them: dead links to fix or redirect. Ties go to the route.
    """
    nf = parsed.filter(F.col("status") == 404)
    per = (nf.groupBy(route("path").alias("route"))
           .agg(F.count(F.lit(1)).alias("not_found"), F.count_distinct("ip").alias("ips"),
                F.count(F.when(F.col("referer").isNotNull(), 1)).alias("referred")))
    ranked = top_n(per, [F.col("not_found").desc(), F.col("route")], n)
    return ranked.select(F.col("rank").cast("int"), "route", "not_found", "ips", "referred")


def not_found_routes_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Ten routes most often answered 404 (dead links)."""
    return not_found_routes(parsed_requests(spark, folder))


def referer_domains(parsed: DataFrame, n: int = 10) -> DataFrame:
    per = (parsed.select(referer_domain("referer").alias("domain")).filter(F.col("domain").isNotNull())
           .groupBy("domain").agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_n(per, [F.col("requests").desc(), F.col("domain")], n)
    return ranked.select(F.col("rank").cast("int"), "domain", "requests")


def referer_domain_topn(spark: SparkSession, folder: str) -> DataFrame:
    """The ten referring domains sending the most requests."""
    return referer_domains(parsed_requests(spark, folder))


def client_breakdown(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy(utc_date("req_ts").alias("req_date"), client_type("user_agent").alias("client"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips")))


def user_agent_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests and addresses by client type (bot, app, mobile, desktop)."""
    return client_breakdown(parsed_requests(spark, folder))


def host_error_rates(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("host", utc_hour("req_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").between(400, 499), 1)).alias("errors_4xx"),
                 F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors_5xx"))
            .withColumn("error_rate", F.col("errors_5xx") / F.col("requests")))


def route_error_rates(parsed: DataFrame) -> DataFrame:
    """Per route template: requests, 4xx and 5xx answers and the 5xx rate, which pages fail."""
    return (parsed.groupBy(route("path").alias("route"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").between(400, 499), 1)).alias("errors_4xx"),
                 F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors_5xx"))
            .withColumn("error_rate", F.col("errors_5xx") / F.col("requests")))


def error_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """4xx/5xx counts and 5xx rate per route template over the whole log."""
    return route_error_rates(parsed_requests(spark, folder))


def error_rate_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly 4xx/5xx counts and 5xx rate per web host."""
    return host_error_rates(parsed_requests(spark, folder))


VISIT_GAP_SECONDS = 1800


def visits(parsed: DataFrame) -> DataFrame:
    """Visits with their landing and exit pages; visitor = (ip, user_agent)."""
    views = page_views(parsed).select("line_id", "ip", "user_agent", "req_ts", url_path("path").alias("url"))
    found = summarise_sessions(views, ["ip", "user_agent"], "req_ts", "line_id", "url", VISIT_GAP_SECONDS)
    return found.select("ip", "user_agent", "session_start", "session_end", F.col("events").alias("views"),
                        F.col("first_url").alias("landing"), F.col("last_url").alias("exit_url"),
                        (F.col("events") == 1).alias("bounced"))


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Web visits split at 30 idle minutes with landing and exit pages."""
    return visits(parsed_requests(spark, folder))


def visits_by_client(parsed: DataFrame) -> DataFrame:
    """Visit statistics per UTC start date and client type, so crawler visits
    stop inflating the human visit, depth and bounce figures.

    The visits are already one row per (visitor, visit); this is a plain
    two-key aggregate over them, partially combined before its shuffle.
    """
    v = visits(parsed).select(
        utc_date("session_start").alias("visit_date"), client_type("user_agent").alias("client"),
        "ip", "user_agent", "views", "bounced",
        (F.unix_micros("session_end") - F.unix_micros("session_start")).alias("_span_us"))
    return (v.groupBy("visit_date", "client")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("ip", "user_agent").alias("visitors"),
                 F.sum("views").alias("page_views"),
                 F.count(F.when(F.col("bounced"), 1)).alias("bounced_visits"),
                 F.sum("_span_us").alias("_span_us"))
            .select("visit_date", "client", "visits", "visitors", "page_views", "bounced_visits",
                    (F.col("bounced_visits") / F.col("visits")).alias("bounce_rate"),
                    (F.col("page_views") / F.col("visits")).alias("avg_views"),
                    (F.col("_span_us") / F.col("visits") / 1e6).alias("avg_duration_s")))


def web_visits_by_client_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily web visits, visitors, depth, bounce rate and duration per client type (bot, app, mobile, desktop)."""
    return visits_by_client(parsed_requests(spark, folder))


def landing_bounces(parsed: DataFrame) -> DataFrame:
    """Per route template of the landing page: visits, single-page visits, bounce rate and mean depth.

    Tells which entry pages lose visitors at once. Built on the visits (one
    row each), so it is one small aggregate after the sessionisation.
    """
    v = visits(parsed).select(route("landing").alias("landing_route"), "views", "bounced")
    return (v.groupBy("landing_route")
            .agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("bounced"), 1)).alias("bounced_visits"),
                 F.sum("views").alias("_views"))
            .select("landing_route", "visits", "bounced_visits",
                    (F.col("bounced_visits") / F.col("visits")).alias("bounce_rate"),
                    (F.col("_views") / F.col("visits")).alias("avg_views")))


def landing_page_bounce_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate and visit depth per landing route of web visits."""
    return landing_bounces(parsed_requests(spark, folder))


def route_transitions(parsed: DataFrame) -> DataFrame:
    """Consecutive view pairs inside visits, counted per (from_route, to_route).

    The session operator hands each view its predecessor in the same visit,
    so no window ever spans a whole visit (a crawler's visit can last days).
    """
    views = page_views(parsed).select("line_id", "ip", "user_agent", "req_ts", route("path").alias("route"))
    tagged = assign_sessions(views, ["ip", "user_agent"], "req_ts", "line_id", VISIT_GAP_SECONDS,
                             prev_cols=["route"])
    pairs = (tagged.filter(F.col("prev_route").isNotNull())
             .select(F.col("prev_route").alias("from_route"), F.col("route").alias("to_route")))
    counts = pairs.groupBy("from_route", "to_route").agg(F.count(F.lit(1)).alias("transitions"))
    w_from = Window.partitionBy("from_route")
    return (counts.withColumn("from_views", F.sum("transitions").over(w_from))
            .withColumn("rate", F.col("transitions") / F.col("from_views")))


def page_transition_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of next-page routes after each route within web visits."""
    return route_transitions(parsed_requests(spark, folder))


SITE = "https://shop.example.com"


def followed_links(parsed: DataFrame, site: str = SITE) -> DataFrame:
    """Distinct links (source, target) between two pages of ``site`` that a visitor followed.

    The referer of a page view is the source. Query strings are cut, and the
    bare site is its front page ``/``.
    """
    after = F.substring("referer", len(site) + 1, 1 << 30)

    def page(path) -> Column:
        cut = url_path(path)
        return F.when(cut == "", "/").otherwise(cut)

    inside = F.col("referer").startswith(site) & ((after == "") | after.startswith("/") | after.startswith("?"))
    return (page_views(parsed).filter(inside).select(page(after).alias("source"), page("path").alias("target"))
            .filter(~F.col("source").startswith("/static/") & (F.col("source") != F.col("target"))).distinct())


def site_page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's pages by PageRank over the links visitors followed: which pages visitors end up on."""
    links = stored(followed_links(parsed_requests(spark, folder)), "site_page_rank")
    return page_rank(links).withColumnRenamed("page", "url")
