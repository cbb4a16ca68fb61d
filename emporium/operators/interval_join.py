"""Point-in-range lookup join (for example an address number in IP ranges).

A range join has no equality key, which would leave Spark with a nested-loop
join. Ranges are cut into fixed-width buckets of the number line instead; a
point joins the ranges of its bucket on equality and then checks the bounds.
Ranges never overlap, so at most one row matches.

The bucketed range table is broadcast only after counting it against a row
limit; a larger one is joined by shuffle on the bucket, where adaptive
execution splits a bucket that a very busy address makes hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest bucketed range table that is broadcast (rows of a few numbers and
# short names, so a few tens of MB at most).
BROADCAST_RANGE_ROWS = 500_000


def range_lookup(points: DataFrame, point_col: str, ranges: DataFrame, start_col: str,
                 end_col: str, bucket_bits: int = 16, broadcast_rows: int = BROADCAST_RANGE_ROWS) -> DataFrame:
    """Left join each point to the range holding it (inclusive bounds).

    Columns of ``ranges`` other than the bounds are appended; they are null
    when the point is null or no range holds it. A range spanning k buckets
    becomes k rows, which is bounded by the width of the number space.
    """
    payload = [c for c in ranges.columns if c not in (start_col, end_col)]
    shift = 1 << bucket_bits
    exploded = ranges.select(
        F.explode(F.sequence(F.floor(F.col(start_col) / shift), F.floor(F.col(end_col) / shift))).alias("_bkt"),
        F.col(start_col).alias("_rs"), F.col(end_col).alias("_re"), *payload)
    if exploded.count() <= broadcast_rows:
        exploded = F.broadcast(exploded)
    pts = points.withColumn("_bkt", F.floor(F.col(point_col) / shift))
    cond = ((pts["_bkt"] == exploded["_bkt"]) & (pts[point_col] >= exploded["_rs"])
            & (pts[point_col] <= exploded["_re"]))
    joined = pts.join(exploded, cond, "left")
    return joined.select(*[pts[c] for c in points.columns], *[exploded[c] for c in payload])
