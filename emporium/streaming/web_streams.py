"""Streaming jobs over the web server access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.web import is_page_view, url_path
from emporium.operators.ranking import top_n_per_group
from emporium.session import table_root
from emporium.sources.access_log import parse_access_lines
from emporium.sources.tables import read_table_stream
from emporium.streaming.sinks import latest_rows, read_optional, run_available, upsert_log_writer

# One web host ships its log two hours behind the others, so rows of a
# window keep arriving for up to two hours after the window's end; three
# hours of watermark delay lets them all count before Spark drops a
# window's state.
WATERMARK_DELAY = "3 hours"
HOT_PAGE_WINDOW = "10 minutes"
HOT_PAGE_SLIDE = "5 minutes"
HOT_PAGES_SCHEMA = "window_start timestamp, window_end timestamp, url string, page_views bigint"


def page_view_rows(parsed: DataFrame) -> DataFrame:
    """Page-view requests as (req_ts, url), the url being the path without its query."""
    pv = is_page_view(F.col("method"), F.col("status"), F.col("path"))
    return parsed.filter(pv).select("req_ts", url_path("path").alias("url"))


def windowed_page_views(views: DataFrame) -> DataFrame:
    """Page views per sliding window and url (batch or stream)."""
    return (views.groupBy(F.window("req_ts", HOT_PAGE_WINDOW, HOT_PAGE_SLIDE).alias("w"), "url")
            .agg(F.count(F.lit(1)).alias("page_views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "url", "page_views"))


def rank_pages(counts: DataFrame, n: int) -> DataFrame:
    """The n most viewed urls of each window; ties go to the smaller url."""
    ranked = top_n_per_group(counts, ["window_start"], [F.col("page_views").desc(), F.col("url")], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "page_views")


def hot_pages_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None,
                     n: int = 5) -> DataFrame:
    """Per ten-minute window sliding by five minutes, the n most viewed pages.

    Raw lines are parsed inside the stream; unparsable lines and lines dated
    more than a day ahead of the clock yield no row. The stream keeps (window, url) counts, combined per partition
    before the shuffle, and writes each changed count to a replay-safe
    upsert log (update mode). Ranking runs when the report is read, over the
    newest count of each (window, url), since a window's top list can change
    with every batch until the watermark closes it.
    """
    lines = read_table_stream(spark, source, "access_log", max_files).select("line_id", "host", "line")
    # A line dated far ahead would push the watermark past all real ones.
    plausible = F.col("req_ts") <= F.current_timestamp() + F.expr("INTERVAL 1 DAY")
    views = page_view_rows(parse_access_lines(lines)).filter(plausible).withWatermark("req_ts", WATERMARK_DELAY)
    writer = windowed_page_views(views).writeStream.outputMode("update")
    run_available(writer.foreachBatch(upsert_log_writer(f"{run_dir}/counts")), f"{run_dir}/checkpoints/counts")
    counts = latest_rows(read_optional(spark, f"{run_dir}/counts", HOT_PAGES_SCHEMA + ", batch int"),
                         ["window_start", "url"])
    return rank_pages(counts, n)


def stream_hot_pages_topn(spark: SparkSession, folder: str) -> DataFrame:
    """Top five most viewed web pages per ten-minute window sliding every five minutes."""
    return hot_pages_stream(spark, folder, table_root(spark, "stream_hot_pages_topn"))
