"""Small shared pieces of the per-text operators: batch slicing, folds and bounded label samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_path
from vitrine.sources.tables import read_table

PIECE_BYTES = 1 << 20
BATCH_ROWS = 1_000  # texts that a Python worker gets at once


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches fit for long texts; Spark's default is ten times as many."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, to be handed to Python workers in small batches."""
    small_batches(spark)
    return read_table(spark, data_dir, "documents")


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of rows of about ``limit`` bytes, so that the arrays made from one stay small.

    A text is never cut: a longer one is a piece of its own.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(texts) or not len(texts):
        yield texts.slice(start)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents outside the held-out fold: doc_id, text, label.

    The sample takes the smallest hashes of ids, so it is the same on every run.
    Its bound makes it safe to broadcast; documents are only filtered, never shuffled.
    Null labels are left out, and a label row that repeats counts once.
    """
    picked = (
        labels.filter(~held_out(F.col("doc_id")) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared work folder and read back: later steps neither repeat them nor lose them with an executor."""
    path = run_path(rows.sparkSession, "llm")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
