"""Parse web server lines in combined log format with a trailing request time.

A line parses only when it is, in full::

    IP - USER [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD PATH PROTOCOL" STATUS BYTES "REFERER" "AGENT" SECONDS

followed by nothing but white space. Everything else (null, empty, truncated,
junk, trailing garbage, impossible dates) is quarantined with its line_id and
host. The parse is one regular-expression rewrite plus a split, so each line
is scanned twice (match test and rewrite) inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_PATTERN = (
    r'^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\s*$'
)
FIELDS = ("ip", "remote_user", "time_text", "method", "path", "protocol",
          "status", "bytes", "referer", "user_agent", "seconds")
_SEP = "\u0001"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = ("line_id", "host", "ip", "remote_user", "req_ts", "method", "path",
                  "protocol", "status", "bytes", "referer", "user_agent", "req_seconds")


def _dash_to_null(c: Column) -> Column:
    return F.when(c != "-", c)


def _with_fields(raw: DataFrame) -> DataFrame:
    replacement = _SEP.join(f"${i}" for i in range(1, len(FIELDS) + 1))
    matched = F.coalesce(F.col("line").rlike(LINE_PATTERN), F.lit(False))
    parts = F.split(F.regexp_replace(F.col("line"), LINE_PATTERN, replacement), _SEP)
    df = raw.select("line_id", "host", "line", matched.alias("_matched"),
                    F.when(matched, parts).alias("_parts"))
    cols = [F.col("_parts")[i].alias(name) for i, name in enumerate(FIELDS)]
    df = df.select("line_id", "host", "line", "_matched", *cols)
    req_ts = F.try_to_timestamp(F.col("time_text"), F.lit(TIME_FORMAT))
    return df.select(
        "line_id", "host", "line", "_matched",
        "ip",
        _dash_to_null(F.col("remote_user")).alias("remote_user"),
        req_ts.alias("req_ts"),
        "method", "path", "protocol",
        F.col("status").cast("int").alias("status"),
        _dash_to_null(F.col("bytes")).try_cast("long").alias("bytes"),
        _dash_to_null(F.col("referer")).alias("referer"),
        "user_agent",
        F.col("seconds").try_cast("double").alias("req_seconds"),
    )


def _ok() -> Column:
    return F.col("_matched") & F.col("req_ts").isNotNull() & F.col("req_seconds").isNotNull()


def parse_access_lines(raw: DataFrame) -> DataFrame:
    """Typed request rows, one per parsable line; see the module docstring."""
    return _with_fields(raw).filter(_ok()).select(*PARSED_COLUMNS)


def access_quarantine(raw: DataFrame) -> DataFrame:
    """line_id, host and the raw line of every line that does not parse."""
    return (_with_fields(raw).filter(~_ok())
            .select("line_id", "host", "line", F.lit("unparsable").alias("reason")))
