"""Corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import words
from emporium.session import new_run_dir, stored
from emporium.sources.tables import read_table, spread_small_input


def word_frequencies(documents: DataFrame) -> DataFrame:
    """Occurrences and distinct documents per lower-cased word.

    Tokenising is a JVM regex over the whole text; counts are aggregated
    map-side, so a very frequent word costs one buffer per partition.
    """
    docs = documents.filter(F.col("text").isNotNull()).select("doc_id", F.explode(words("text")).alias("word"))
    return docs.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("doc_id").alias("docs"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over the documents table."""
    return word_frequencies(spread_small_input(read_table(spark, folder, "documents")))


def postings(documents: DataFrame) -> DataFrame:
    """For every word and document holding it: occurrences, documents with the word, and the word's weight there.

    The weight is the occurrences times the logarithm of all documents over
    those with the word, so a word that every document holds weighs nothing.
    """
    found = (documents.filter(F.col("text").isNotNull()).select("doc_id", F.explode(words("text")).alias("word"))
             .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences")))
    found = stored(found, "postings")  # read three times below; the texts are split once
    whole = found.agg(F.count_distinct("doc_id").alias("n")).scalar()
    per_word = found.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    return found.join(per_word, "word").select(
        "word", "doc_id", "occurrences", "docs", (F.col("occurrences") * F.log(whole / F.col("docs"))).alias("weight"))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table's inverted index, written as a table."""
    out = new_run_dir(spark, "inverted_index")
    postings(spread_small_input(read_table(spark, folder, "documents"))).write.parquet(out)
    return spark.read.parquet(out)
