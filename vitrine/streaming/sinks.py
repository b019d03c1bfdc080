"""Per-batch sinks for ``foreachBatch`` jobs that hold every batch exactly once.

``foreachBatch`` runs a batch at least once: after a failure the same batch
id runs again on the same input.  Each batch therefore writes to its own
``batch_id=N`` folder with overwrite, so a rerun replaces its own output and
the sink as a whole holds every batch exactly once.

Messages for others are published to a ``Target``, a folder in any file format.
There a batch counts once its commit marker is written, after all of its files.
A rerun of a committed batch changes nothing; one that stopped halfway left no
marker and is written anew.  ``published`` reads committed batches only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id), partitionBy=partition_by)


def read_sink(spark: SparkSession, root: str, schema: str, before: int | None = None, only: int | None = None) -> DataFrame:
    """All batches of a sink, those before one, or only one (empty when nothing was written yet)."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        frame = spark.read.schema(full).parquet(root)
    except Exception as err:  # a sink with no batch yet has no folder
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        frame = spark.createDataFrame([], full)
    if before is not None:
        frame = frame.filter(F.col(BATCH_COLUMN) < before)
    if only is not None:
        frame = frame.filter(F.col(BATCH_COLUMN) == only)
    return frame.drop(BATCH_COLUMN)


COMMITS = "_commits"  # a folder that Spark's readers skip
_COMMIT_SCHEMA = "n_messages bigint"


@dataclass(frozen=True)
class Target:
    """Where messages are published: a file format that Spark writes, a folder and writer options."""

    format: str
    path: str
    options: dict[str, str] = field(default_factory=dict)

    @property
    def commits(self) -> str:
        return f"{self.path}/{COMMITS}"


def committed_batches(spark: SparkSession, target: Target) -> DataFrame:
    """One row per committed batch: n_messages, batch_id."""
    full = f"{_COMMIT_SCHEMA}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(full).parquet(target.commits)
    except Exception as err:  # nothing is committed yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def publish(messages: DataFrame, target: Target, batch_id: int) -> bool:
    """Publish one batch of binary ``value`` messages; false when it was committed before.

    The text format gets one message a line, every other one the binary column.
    Text is compressed with gzip unless the target's options name another
    ``compression``: messages repeat their keys, and plain text takes far more room.
    """
    spark = messages.sparkSession
    if committed_batches(spark, target).filter(F.col(BATCH_COLUMN) == batch_id).count():
        return False
    value = F.decode("value", "UTF-8").alias("value") if target.format == "text" else F.col("value")
    folder = batch_path(target.path, batch_id)
    options = {"compression": "gzip", **target.options} if target.format == "text" else target.options
    messages.select(value).write.mode("overwrite").format(target.format).options(**options).save(folder)
    written = _read_messages(spark, target, folder).count()
    spark.range(1).select(F.lit(written).cast("bigint").alias("n_messages")).coalesce(1).write.mode("overwrite").parquet(
        batch_path(target.commits, batch_id)
    )
    return True


def _read_messages(spark: SparkSession, target: Target, *folders: str) -> DataFrame:
    kind = "string" if target.format == "text" else "binary"
    reader = spark.read.format(target.format).options(**target.options).schema(f"value {kind}")
    return reader.load(list(folders)).select(F.col("value").cast(BinaryType()).alias("value"))


def published(spark: SparkSession, target: Target) -> DataFrame:
    """The messages of all committed batches, as a binary ``value`` column."""
    batches = sorted(row[BATCH_COLUMN] for row in committed_batches(spark, target).select(BATCH_COLUMN).collect())
    if not batches:
        return spark.createDataFrame([], "value binary")
    return _read_messages(spark, target, *[batch_path(target.path, b) for b in batches])


KIND_COLUMN = "kind"


def write_batch_parts(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's outputs and state in a single job, one folder per kind."""
    df.write.mode("overwrite").partitionBy(KIND_COLUMN).parquet(batch_path(root, batch_id))


def read_kind(spark: SparkSession, root: str, kind: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Rows of one kind, from every batch or from one batch (empty when absent)."""
    full = f"{schema}, {KIND_COLUMN} string, {BATCH_COLUMN} bigint"
    path = root if batch_id is None else batch_path(root, batch_id)
    try:
        frame = spark.read.schema(full).option("basePath", root).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        frame = spark.createDataFrame([], full)
    return frame.filter(F.col(KIND_COLUMN) == F.lit(kind)).drop(KIND_COLUMN, BATCH_COLUMN)
