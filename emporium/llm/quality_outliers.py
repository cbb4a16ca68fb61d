"""Quality rules by robust outlier detection, in DataFrame operations only.

Every document gets counts of its words, symbols, capitals and repetitions. A
document fails outright when it has under ten words or when over a fifth of
its words lie in passages that it repeats. The others are compared with
the documents of their source and with those of their language, whatever the source:

1. Each count becomes its excess over the group's median rate, divided by the
   spread that a text of that length has by chance. Short and long texts are
   then on one scale.
2. The minimum covariance determinant (MCD) of each group is found by
   concentration steps: take the half of the rows nearest to the current
   centre, estimate centre and covariance from them, repeat. The first centre
   and spread are medians. Far junk can't stretch the estimate, as long as it
   is the minority, even if all of it is one text.
3. A document's two Mahalanobis distances are combined. The larger its source, the
   more the distance to the source counts. Documents beyond a limit are rejected; the
   fewer documents a language has, the wider the limit. Both weights change little by
   little, so no single document more or less turns a test on or off.

A concentration step is one aggregation: rows are summed by (group, distance
bin) first, by many tasks, and then the nearest of a group's few hundred bins are added up. The sums are of whole numbers,
so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import key_of, sent_if_small, words_of, written
from emporium.sources.tables import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Counts compared between documents, with the smallest standard deviation assumed for
# each (in units of excess per root of the word count). It keeps a statistic that is zero
# in most documents from condemning the few that have a little of it.
COMPARED = {"word_chars": 1.0, "n_symbols": 0.5, "n_capitals": 0.5, "n_repeat_words": 1.5}
FIXED_POINT = 256  # statistics are whole multiples of 1/256
LARGEST = 200.0  # statistics are clipped here, far beyond any cut
NEAREST = 0.5  # share of a group that the estimate rests on
STEPS = 5
SOURCE_DOCS = 25  # documents at which a source counts as much as its language
LANGUAGE_DOCS = 20  # documents at which a language's limit is twice that of a very large one


def chi_square_quantile(p: float, dims: int) -> float:
    """Wilson and Hilferty's approximation."""
    a = 2 / (9 * dims)
    return dims * (1 - a + NormalDist().inv_cdf(p) * math.sqrt(a)) ** 3


def chi_square_cdf(x: float, dims: int) -> float:
    a = 2 / (9 * dims)
    return NormalDist().cdf(((x / dims) ** (1 / 3) - 1 + a) / math.sqrt(a))


def _repeated_starts(ordered: Column) -> Column:
    """Positions of the windows whose hash occurs twice or more.

    ``ordered`` holds (hash, position) sorted, so equal windows are neighbours.
    """
    same = F.transform(ordered, lambda p, k: F.when(
        (p["h"] == F.get(ordered, k - 1)["h"]) | (p["h"] == F.get(ordered, k + 1)["h"]), p["i"]))
    return F.sort_array(F.filter(same, lambda i: i.isNotNull()))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def with_statistics(docs: DataFrame, text: str = "text", out: str = "stats") -> DataFrame:
    """Add the struct ``out``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals.

    Null text counts as empty.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns]
    t = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(*keep, words_of(F.col(text)).alias("_w"))
    last = F.size("_w") - WINDOW_WORDS

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col("_w"), i + k) for k in range(WINDOW_WORDS)])

    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select(*keep, hashes.alias("_h"), lines.alias("_lines"),
                   F.size("_w").cast("long").alias("_n"),
                   F.length(F.array_join("_w", "")).cast("long").alias("_chars"))
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    pairs = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.select(*keep, "_lines", "_n", "_chars", F.when(repeats, pairs).alias("_pairs"))
    df = df.select(*keep, "_lines", "_n", "_chars",
                   F.when(F.col("_pairs").isNotNull(), _repeated_starts(F.col("_pairs"))).alias("_at"))
    covered = F.transform("_at", lambda s, k: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col("_at"), k + 1) - s, F.lit(WINDOW_WORDS))).cast("long"))
    return df.select(*keep, F.struct(
        F.col("_n").alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_sum(covered), F.lit(0).cast("long")).alias("n_repeat_words"),
        F.length(F.regexp_replace(t, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    ).alias(out))


def base_failed(stats: Column) -> Column:
    """Too short, or too much of it is repeated."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


def _inverse_factor(est: DataFrame, dims: Sequence[int]) -> DataFrame:
    """From covariances ``c_i_j`` the matrix ``m_i_j`` with squared distance = |m (x - centre)|^2.

    It is the inverse of the covariance's Cholesky factor.
    """
    for i in dims:
        for j in range(i + 1):
            inner = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            est = est.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(inner, F.lit(1e-9))) if i == j
                                 else inner / F.col(f"l_{j}_{j}"))
    for i in dims:
        for j in range(i + 1):
            top = F.lit(1.0 if i == j else 0.0) - sum(
                (F.col(f"l_{i}_{k}") * F.col(f"m_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            est = est.withColumn(f"m_{i}_{j}", top / F.col(f"l_{i}_{i}"))
    return est.select("cell", *[f"mu_{i}" for i in dims], *[f"m_{i}_{j}" for i in dims for j in range(i + 1)])


def _squared_distance(dims: Sequence[int], est: Callable[[str], Column] = F.col,
                      x: Callable[[int], Column] = lambda i: F.col(f"x_{i}")) -> Column:
    parts = [sum((est(f"m_{i}_{j}") * (x(j) / FIXED_POINT - est(f"mu_{j}")) for j in range(i + 1)), F.lit(0.0))
             for i in dims]
    return sum((p * p for p in parts), F.lit(0.0))


def _concentrate(x: DataFrame, est: DataFrame, floors: Sequence[float]) -> DataFrame:
    """One concentration step: centre and covariance of the rows nearest to the current centre."""
    dims = range(len(floors))
    bins = (x.join(sent_if_small(est), "cell").withColumn("bin", F.floor(16 * F.log(_squared_distance(dims) + 0.01)))
            .groupBy("cell", "bin")
            .agg(F.count("*").alias("n"), *[F.sum(f"x_{i}").alias(f"s_{i}") for i in dims],
                 *[F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"p_{i}_{j}") for i in dims for j in range(i + 1)]))
    # Stored, so that the steps below read a group's finished sums only.
    bins = written(bins, "quality-bins")
    by_cell = Window.partitionBy("cell")
    nearer = F.sum("n").over(by_cell.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    near = (bins.withColumn("nearer", F.coalesce(nearer, F.lit(0))).withColumn("all", F.sum("n").over(by_cell))
            .withColumn("room", F.ceil(NEAREST * F.col("all")) - F.col("nearer")).filter("room > 0"))
    # Of the bin that crosses the limit only the needed share counts: copies of one text all lie in one bin.
    sums = near.groupBy("cell").agg(*[
        F.sum(F.when(F.col("n") <= F.col("room"), F.col(c)).otherwise(F.round(F.col(c) * (F.col("room") / F.col("n"))))
              .cast("long")).cast("double").alias(c) for c in near.columns if c == "n" or c[:2] in ("s_", "p_")])
    # Rows near the centre understate the spread; this factor makes it right for normal data.
    reach = chi_square_quantile(NEAREST, len(floors))
    widen = NEAREST / chi_square_cdf(reach, len(floors) + 2)

    def mean(i: int) -> Column:
        return F.col(f"s_{i}") / F.col("n") / FIXED_POINT

    def cov(i: int, j: int) -> Column:
        return F.col(f"p_{i}_{j}") / F.col("n") / FIXED_POINT ** 2 - mean(i) * mean(j)

    est = sums.select("cell", *[mean(i).alias(f"mu_{i}") for i in dims],
                      *[(widen * cov(i, j) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
                        for i in dims for j in range(i + 1)])
    return written(_inverse_factor(est, dims), "quality-estimates")


def judge(docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text", lang: str = "lang",
          source: str = "source", tail: float = 1e-7) -> DataFrame:
    """Judge every document; returns (row, stats, base_failed, distance, kept).

    ``row`` is a struct of the columns in ``carry`` (all by default), so they
    can't clash with the added ones. ``distance`` is the squared Mahalanobis
    distance, combined and divided as the module describes; null where
    ``base_failed``. ``kept`` is false for base failures and for distances that under
    ``tail`` of a normal population would reach. A null language or source is a value of
    its own. Null and empty texts have no words and fail; repeated rows are judged
    alike; an empty table gives an empty result.

    Texts are scanned once: the carried columns are written next to the
    statistics, and the estimation reads only the latter.
    """
    carry = list(docs.columns if carry is None else carry)
    slim = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), key_of(lang).alias("lang_key"),
                       key_of(source).alias("source_key"), F.col(f"`{text}`").alias("text"))
    measured = with_statistics(slim).select("row", "lang_key", "stats", F.concat_ws("/", "lang_key", "source_key").alias("own"))
    measured = written(measured.withColumn("base_failed", base_failed(F.col("stats"))), "quality-statistics")

    names, floors = list(COMPARED), list(COMPARED.values())
    dims = range(len(names))
    n = F.col("stats.n_words")
    counts = measured.filter(~F.col("base_failed")).select("stats", F.explode(F.array("own", "lang_key")).alias("cell"))
    # Rates in hundredths have few distinct values, so the exact median needs little memory.
    rates = written(counts.groupBy("cell").agg(F.count("*").alias("docs"), *[
        F.percentile(F.round(100 * F.col(f"stats.{c}") / n), F.lit(0.5)).alias(f"rate_{i}")
        for i, c in enumerate(names)]), "quality-rates")

    # Beyond sampling noise, allow for texts that differ by a twentieth for good reasons.
    spread = F.sqrt(n + (n / 20) ** 2)

    def place(i: int, rate: Column) -> Column:
        beyond = (F.col(f"stats.{names[i]}") - rate / 100 * n) / spread
        return F.round(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), beyond)) * FIXED_POINT).cast("long")

    x = written(counts.join(sent_if_small(rates), "cell").select("cell", *[place(i, F.col(f"rate_{i}")).alias(f"x_{i}") for i in dims]),
                "quality-points")
    centres = written(x.groupBy("cell").agg(*[F.percentile(f"x_{i}", F.lit(0.5)).alias(f"mid_{i}") for i in dims]),
                      "quality-centres")
    widths = x.join(sent_if_small(centres), "cell").groupBy("cell").agg(
        *[F.first(f"mid_{i}").alias(f"mid_{i}") for i in dims],
        *[F.percentile(F.abs(F.col(f"x_{i}") - F.col(f"mid_{i}")), F.lit(0.5)).alias(f"off_{i}") for i in dims])

    def width(i: int) -> Column:  # 1.4826 median deviations are a standard deviation of normal data
        return 1.4826 * F.col(f"off_{i}") / FIXED_POINT

    est = widths.select("cell", *[(F.col(f"mid_{i}") / FIXED_POINT).alias(f"mu_{i}") for i in dims],
                        *[(width(i) ** 2 + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
                          for i in dims for j in range(i + 1)])
    est = written(_inverse_factor(est, dims), "quality-estimates")
    for _ in range(STEPS):
        est = _concentrate(x, est, floors)

    cells = sent_if_small(written(rates.join(est, "cell").select("cell", F.struct("*").alias("g")), "quality-cells"))

    def distance_to(group: str) -> Column:
        def get(name: str) -> Column:
            return F.col(group)[name]

        return _squared_distance(dims, get, lambda i: place(i, get(f"rate_{i}")))

    judged = (measured.join(cells.toDF("own", "source_group"), "own", "left")
              .join(cells.toDF("lang_key", "language_group"), "lang_key", "left"))
    own_docs, all_docs = F.col("source_group.docs"), F.col("language_group.docs")
    weight = own_docs / (own_docs + SOURCE_DOCS)
    combined = F.pow(distance_to("source_group"), weight) * F.pow(distance_to("language_group"), 1 - weight)
    distance = F.when(~F.col("base_failed"), combined * all_docs / (all_docs + LANGUAGE_DOCS))
    limit = chi_square_quantile(1 - tail, len(names))
    return (judged.select("row", "stats", "base_failed", distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit)))


def reject_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).filter("kept").select("row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    verdicts = judge(read_table(spark, folder, "documents"), carry=["doc_id"])
    return verdicts.select(
        "row.doc_id", *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "n_capitals")],
        "base_failed", "kept", "distance")
