"""Preparation of a document corpus for training, as stages that each read what the one before kept.

``run(spark, data_dir)`` takes ``documents`` through all stages and returns the
token ids of what is left.  Each stage's output is a Parquet table in the
shared work folder, so a later failure does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, byte_repeats, decontamination, near_duplicates, toxicity
from vitrine.llm.texts import read_documents, small_batches, stored
from vitrine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not call toxic."""
    small_batches(spark)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxic_passages(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    small_batches(spark)
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur more than once in the corpus."""
    small_batches(spark)
    return byte_repeats.cut_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, not even with a few edits."""
    small_batches(spark)
    for items in decontamination.item_blocks(read_table(spark, data_dir, "benchmark")):
        docs = docs.filter(F.size(decontamination.benchmark_matches(F.col("text"), items)) == 0)
    return docs


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, token_ids, and whether decoding them gives the text back."""
    small_batches(spark)
    text = F.coalesce("text", F.lit(""))
    both = docs.select("doc_id", text.alias("text"), byte_bpe.round_trip(text, byte_bpe.read_vocabulary()).alias("t"))
    same = F.col("t.decoded") == F.col("text")
    return both.select("doc_id", F.size("t.ids").alias("n_tokens"), F.col("t.ids").alias("token_ids"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
