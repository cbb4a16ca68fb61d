"""Mix sources to target weights by temperature, in DataFrame operations only.

A source with share p of all tokens gets a weight in proportion to p^a. With
a = 1 the mix is the corpus as it is; the smaller a, the more even it gets. The
exponent is found by repeated interval halving, so that the mix reaches a
target entropy or repeats no source more often than a limit.

Weights become token budgets. A source's documents fall into blocks by hash.
Each pass over the source takes its blocks in a new random order, and the last
pass stops where the budget is used up. Which rows that pass takes follows from
hashes and one threshold per source, so texts are never shuffled or sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import key_of, written
from emporium.sources.tables import read_table

LEAST_BLOCKS = 4096  # of any source, so that small ones too are spread over the whole mix
BLOCK_DOCS = 4096  # documents of a block at most, on average


def word_count(text: Column) -> Column:
    """Words of a text plus one for its end, so that an empty document counts too."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def find_exponent(totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The least exponent in [0, 1] whose mix keeps to the target.

    ``target_entropy`` is a fraction of the entropy of an even mix: the mix
    reaches it with as little change as possible. ``max_repeats`` bounds the
    passes over any source while every source is read at least once: the mix
    is as even as that allows. Give one of the two. ``totals`` holds
    ``tokens`` per source.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give a target entropy or a repetition limit")
    whole, sources = totals.agg(F.sum("tokens"), F.count("*")).first()
    if not whole or sources < 2:
        return 1.0
    low, high, parts = 0.0, 1.0, 16
    share = F.col("tokens") / F.lit(float(whole))
    while high - low > 1e-9:  # each job halves the interval four times
        grid = [low + (high - low) * k / parts for k in range(1, parts)]
        row = totals.agg(*[c for a in grid for c in (
            F.sum(share ** a), F.sum(share ** a * F.log(share)), F.max(share ** (a - 1)), F.min(share ** (a - 1)))]).first()
        even_enough = []
        for k, a in enumerate(grid):
            z, weighted, most, least = row[4 * k:4 * k + 4]
            if max_repeats is not None:
                even_enough.append(most / least > max_repeats)  # still too even
            else:
                even_enough.append(math.log(z) - a * weighted / z >= target_entropy * math.log(sources))
        k = sum(even_enough)  # both conditions hold for small exponents and fail from some point on
        low, high = ([low, *grid][k], [*grid, high][k])
    return high if max_repeats is not None else low


def source_budgets(slim: DataFrame, target_entropy: float | None, max_repeats: float | None,
                   token_budget: int | None) -> DataFrame:
    """Per source: its blocks, weight, and how many passes over it fill its budget.

    ``slim`` holds ``source_key`` and ``tokens`` per document.
    """
    totals = written(slim.groupBy("source_key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")),
                     "mixing-totals")
    exponent = find_exponent(totals, target_entropy, max_repeats)
    power = F.col("tokens").cast("double") ** exponent
    norm = totals.agg(F.sum(power)).first()[0] or 1.0
    if token_budget is None:  # the least at which every source is read in full
        token_budget = totals.agg(F.max(F.col("tokens") * norm / power)).first()[0] or 0.0
    # Rounded, as a budget of one whole pass may come out a hair short of it.
    passes = F.round(power / norm * F.lit(float(token_budget)) / F.col("tokens"), 6)
    return written(totals.select("source_key", "tokens", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("docs") / BLOCK_DOCS)).alias("blocks"),
                                 (power / norm).alias("weight"), passes.alias("passes")), "mixing-budgets")


def _block_rank(last_pass: Column) -> Column:
    """The place of a document's block in the random order of one pass."""
    return F.xxhash64("source_key", F.pmod(F.col("h"), F.col("blocks")), last_pass)


def _last_pass_ends(slim: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the block rank, and the document rank in that block, at which the last pass stops."""
    last = F.floor("passes")
    left = F.round((F.col("passes") - last) * F.col("tokens")).cast("long")
    partial = budgets.select("source_key", "blocks", last.alias("last"), left.alias("left")).filter("left > 0")
    ranked = slim.join(partial, "source_key").withColumn("rank", _block_rank(F.col("last")))
    before = F.sum("tokens").over(Window.partitionBy("source_key").orderBy("rank")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (ranked.groupBy("source_key", "rank", "left").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.coalesce(before, F.lit(0))))
    split = written(blocks.filter("before < left AND left <= before + tokens")
                    .select("source_key", "rank", (F.col("left") - F.col("before")).alias("room")), "mixing-split")
    earlier = F.sum("tokens").over(Window.partitionBy("source_key").orderBy("place")
                                   .rangeBetween(Window.unboundedPreceding, -1))
    taken = (ranked.join(split, ["source_key", "rank"]).withColumn("place", F.xxhash64("h", "last"))
             .withColumn("earlier", F.coalesce(earlier, F.lit(0))).filter("earlier < room"))
    return written(taken.groupBy("source_key").agg(F.first("rank").alias("end_rank"), F.max("place").alias("end_place")),
                   "mixing-ends")


def mix(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
        token_budget: int | None = None, carry: list[str] | None = None, doc_id: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """Documents repeated to their source's budget; returns (row, weight, pass, mix_at).

    ``row`` is a struct of the columns in ``carry`` (all by default). One of
    ``target_entropy`` and ``max_repeats`` sets the mix, see
    :func:`find_exponent`. Without ``token_budget`` no document is left out:
    the budget is the least that reads the largest source once. With one, a
    source misses its share by one document at most. ``mix_at``, from 0 to 1,
    is where a row's block comes in the mix: sorted by it, sources alternate at
    their weights all the way.

    A null source is a source of its own. Null and empty texts count as one
    token. Rows that repeat an id are taken or left together. An empty table
    gives an empty mix.
    """
    carry = docs.columns if carry is None else carry
    h = F.xxhash64(F.col(f"`{doc_id}`"), F.lit(seed))
    slim = written(docs.select(key_of(source).alias("source_key"), h.alias("h"),
                               word_count(F.col(f"`{text}`")).alias("tokens")), "mixing-tokens")
    budgets = source_budgets(slim, target_entropy, max_repeats, token_budget)
    plan = written(budgets.join(_last_pass_ends(slim, budgets), "source_key", "left")
                   .select("source_key", "blocks", "weight", "passes", "end_rank", "end_place"), "mixing-plan")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), key_of(source).alias("source_key"),
                       h.alias("h")).join(plan, "source_key")
    whole = F.floor("passes")
    rank, place = _block_rank(whole), F.xxhash64("h", whole)
    in_last = (rank < F.col("end_rank")) | ((rank == F.col("end_rank")) & (place <= F.col("end_place")))
    times = whole + F.when(in_last, 1).otherwise(0)
    rows = rows.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1))))
    along = _block_rank(F.col("pass")) / F.lit(2.0 ** 64) + 0.5
    return rows.select("row", "weight", "pass",
                       F.least(F.lit(1.0), (F.col("pass") + along) / F.col("passes")).alias("mix_at"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents in which no source is read more than one and a half times."""
    mixed = mix(read_table(spark, folder, "documents"), max_repeats=1.5, carry=["doc_id", "source"])
    return mixed.select("row.doc_id", "row.source", "weight", F.col("pass").alias("mix_pass"), "mix_at")
