"""Prepare a corpus for training: clean it, drop copies, balance its sources and encode it.

``run`` applies the stages in order to the documents of a folder. Each stage gets
what the one before kept, stored and read back, and returns documents with their
own columns; the last returns their token ids. Once a stage is stored, the tables it
worked with are deleted; the documents between stages go when the result is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import quality_outliers, quality_trees, simhash, source_mixing, streaming_bpe
from emporium.session import new_run_dir, passing_tables, stored_at
from emporium.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves, or stand out from their source."""
    return quality_outliers.reject_outliers(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that look like those labelled as poor."""
    return quality_trees.keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, radius=2)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, one and a half times at most, in mixed order; none is left out."""
    return source_mixing.mix(docs, max_repeats=1.5).sort("mix_at").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents."""
    return streaming_bpe.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    result = new_run_dir(spark, "pipeline")
    with passing_tables(spark):
        for name, stage in STAGES[:-1]:
            path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
            with passing_tables(spark):
                docs = stored_at(stage(spark, docs, sf_dir), path)
        return stored_at(STAGES[-1][1](spark, docs, sf_dir), result)
