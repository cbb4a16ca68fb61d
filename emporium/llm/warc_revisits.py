"""Resolve the "not modified" records of a web archive.

A crawler that is told "304 Not Modified" stores a revisit record without a body.
To read the page as it was then, one needs the latest full response for the same
address before that moment: one with status 200, as errors, redirects and partial
bodies stored in between are not the page. Addresses are compared in canonical form. The response
is accepted only if its validators (entity tag, modification time, payload digest)
agree with those that the revisit carries. Its headers are then updated from the
304's, except for those that describe the stored body or the connection.

The search is an as-of join by address and time. It runs on slim records in blocks
of time, so an address with a third of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import written
from emporium.operators.adjacent import last_value_before

BLOCK_MICROS = 3_600_000_000

# Header fields of a 304 answer that never replace those of the stored response.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, and a path of at least ``/``."""
    url = F.regexp_replace(F.btrim(url), "#.*$", "")
    start = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(start) + 1)
    start = F.regexp_replace(F.regexp_replace(start, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(start, F.when((start != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def _lowered(headers: Column) -> Column:
    """Headers with names in lower case; of names that then meet, the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"]))
    first = F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record: (record_id, url, response_id, outcome, headers).

    ``records`` has record_id (a number), warc_type (``response`` or
    ``revisit``), http_status (a number), url, captured_at, headers (a map) and
    payload_digest. Only responses with status 200 are full ones. Records with the same address and time follow in order of record_id.

    ``outcome`` is ``resolved``, ``changed`` if a validator disagrees, or
    ``missing`` without an earlier full response. Validators that either side lacks
    aren't compared. Only ``resolved`` rows have headers: the response's, updated.
    Revisits without address or time are ``missing``, and such responses resolve
    nothing. Repeated records give repeated rows. An empty table gives an empty result.
    """
    slim = records.filter(F.col("warc_type").isin("response", "revisit")).select(
        "record_id", "warc_type", "http_status", canonical_url(F.col("url")).alias("url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), _lowered(F.col("headers")).alias("headers"),
        "payload_digest")
    usable = F.col("url").isNotNull() & F.col("at").isNotNull()
    full = F.when((F.col("warc_type") == "response") & (F.col("http_status") == 200) & usable,
                  F.struct("record_id", F.array_sort(F.map_entries("headers")).alias("headers"), "payload_digest"))
    slim = written(slim.withColumn("response", full), "revisit-records")
    revisits = F.col("warc_type") == "revisit"
    found = (last_value_before(slim.filter(usable), ["url"], F.col("at"), "record_id", "response", BLOCK_MICROS, "base")
             .filter(revisits))
    lost = slim.filter(revisits & ~usable).withColumn("base", F.lit(None).cast(slim.schema["response"].dataType))
    found = found.unionByName(lost)

    stored = F.map_from_entries("base.headers")
    pairs = [(F.col("headers")[h], stored[h]) for h in ("etag", "last-modified")]
    pairs.append((F.col("payload_digest"), F.col("base.payload_digest")))
    differs = F.lit(False)
    for new, old in pairs:
        # A weak tag names the same content as the strong one.
        new, old = F.regexp_replace(new, "^W/", ""), F.regexp_replace(old, "^W/", "")
        differs = differs | F.coalesce(new != old, F.lit(False))
    outcome = F.when(F.col("base").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name))
    return found.select("record_id", "url", F.col("base.record_id").alias("response_id"), outcome.alias("outcome"),
                        F.when(outcome == "resolved", F.map_concat(kept, updates)).alias("headers"))
