"""PageRank of a link graph, exact to a relative tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emporium.session import stored

DAMPING = 0.85


def page_rank(links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9) -> DataFrame:
    """(page, inlinks, outlinks, page_rank) for every page of the distinct links (source, target).

    A page passes ``damping`` of its rank on to the pages it links to, in
    equal parts; pages without links pass theirs to all pages. Ranks sum to 1.

    Each step is one join and one aggregation over the links, stored below the
    checkpoint folder. What every page gets alike follows from one total, so
    no step needs pages without links apart. Steps go on until no page's rank
    changes by more than ``tolerance`` of itself; their number depends on how
    the links mix, not on how many there are.
    """
    ends = links.select(F.explode(F.array(
        F.struct(F.col("source").alias("page"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("target").alias("page"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("_")).select("_.*")
    pages = stored(ends.groupBy("page").agg(F.sum("i").alias("inlinks"), F.sum("o").alias("outlinks")), "page_rank/pages")
    n = pages.count()
    if not n:
        return pages.withColumn("page_rank", F.lit(0.0))
    # Every page also links to itself with share 0, so that those without inlinks stay in the sums.
    shares = (links.join(pages.select(F.col("page").alias("source"), "outlinks"), "source")
              .select("source", "target", (1 / F.col("outlinks")).alias("share"))
              .unionByName(pages.select(F.col("page").alias("source"), F.col("page").alias("target"),
                                        F.lit(0.0).alias("share"))))
    shares = stored(shares, "page_rank/shares")
    received, alike = pages.select("page", F.lit(0.0).alias("received")), 1 / n
    while True:
        rank = damping * F.col("received") + F.lit(alike)
        own = F.max(F.when(F.col("source") == F.col("target"), F.col("received")))
        step = (shares.join(received.select(F.col("page").alias("source"), "received"), "source")
                .groupBy(F.col("target").alias("page"))
                .agg(F.sum(F.col("share") * rank).alias("received"), own.alias("before")))
        change = F.abs(F.col("received") - F.col("before")) / (F.col("received") + F.lit(alike))
        seen = Observation()
        received = stored(step.observe(seen, F.sum("received").alias("total"), F.max(change).alias("largest")),
                          "page_rank/steps").select("page", "received")
        total, largest = seen.get["total"], seen.get["largest"]
        alike = (1 - damping * total) / n
        if largest <= tolerance:
            break
    return pages.join(received, "page").select(
        "page", "inlinks", "outlinks", (damping * F.col("received") + F.lit(alike)).alias("page_rank"))
