"""Bounded samples of large tables, and what the pipeline leaves behind."""

import glob

from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm.common import sampled
from emporium.session import checkpoint_root


def test_samples_take_the_smallest_hashes(spark):
    rows = spark.range(20_000).withColumn("kind", F.when(F.col("id") < 30, "rare").otherwise("common"))
    hashed = rows.withColumn("h", F.xxhash64("id"))
    first = lambda df, n: {r.id for r in df.orderBy("h").limit(n).collect()}
    assert {r.id for r in sampled(rows, "id", 500).collect()} == first(hashed, 500)
    got = sampled(rows, "id", 200, "kind").collect()
    assert {r.id for r in got if r.kind == "common"} == first(hashed.filter("kind = 'common'"), 200)
    assert sum(r.kind == "rare" for r in got) == 30
    assert sampled(rows.limit(0), "id", 5).count() == sampled(rows.limit(0), "id", 5, "kind").count() == 0


def test_a_repeated_id_does_not_fill_the_sample(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("id"))
    assert sampled(rows, "id", 400).count() == 400


def test_the_pipeline_leaves_its_result_only(spark, odd):
    folder = checkpoint_root(spark).removeprefix("file:") + "/emporium"
    before = set(glob.glob(f"{folder}/**/*.parquet", recursive=True))
    tokens = corpus_pipeline.run(spark, odd)
    left = set(glob.glob(f"{folder}/**/*.parquet", recursive=True)) - before
    assert left == {f.removeprefix("file:").replace("///", "/") for f in tokens.inputFiles()}


def test_the_pipeline_on_an_empty_table(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
