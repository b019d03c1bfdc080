"""Partitioning helpers for small inputs that drive large or costly work.

Adaptive execution sizes partitions by bytes, which suits most stages.  Two
kinds of input need the opposite: rows that fan out into many output rows
(shoppers expanded over ticks) and rows that are costly per byte (JSON
message bodies).  ``spread`` gives them an explicit partition count, which
adaptive execution keeps, so the work runs on every core; input that
already arrives in enough splits is left as it is.

``file_per_task`` does the same for a table whose files hold many rows in few bytes.

``by_key`` is for large tables: it bounds the rows that a task holds at once.

``split_join`` is an equi-join for few, heavy keys.  It splits the rows of every
key on both sides, so a task gets a bounded share of a key, not all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_PER_TASK = 1_000_000


def parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def spread(df: DataFrame, *cols: str, source: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into one partition per core slot,
    unless its input (``source``, by default ``df``) already arrives in at
    least that many splits, as large inputs on a cluster do.

    Counting splits plans the scan; it runs no job.
    """
    target = parallelism(df)
    splits = (source if source is not None else df).rdd.getNumPartitions()
    return df.repartition(target, *cols) if splits < target else df


def file_per_task(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, read with a task for each file of a few megabytes.

    Spark fills a task up to a size in bytes.  Campaign sales repeat so much
    that this would be a hundred million rows.  The sizes are settings, so the
    table is read in a session of its own and those of ``spark`` stay.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session.read.parquet(path)


def by_key(df: DataFrame, *cols: str, sources: list[DataFrame]) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` for steps that sort or hold the rows of a whole partition.

    ``sources`` are the tables behind ``df``, whose rows are counted.  Large
    ones get more partitions than the session's shuffles have, so that the
    memory of a task does not grow with the tables.
    """
    tasks = sum(source.count() for source in sources) // ROWS_PER_TASK
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *cols) if tasks > shuffle else df.repartition(*cols)


def split_join(left: DataFrame, left_id: str, parts: int, right: DataFrame, right_id: str, blocks: int, on: list[str]) -> DataFrame:
    """Inner join on ``on`` where one key may hold most rows of both sides.

    A hash of its id column deals the left side into ``parts`` and the right
    side into ``blocks``, and every row is sent to all splits of the other
    side.  Whatever the sizes, the plan is the same; where the right side is
    small, the planner still broadcasts it.
    """
    part, block = F.pmod(F.xxhash64(left_id), F.lit(parts)), F.pmod(F.xxhash64(right_id), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    dealt = left.withColumn("_part", part).withColumn("_block", every(blocks))
    sent = right.withColumn("_block", block).withColumn("_part", every(parts))
    return dealt.join(sent, [*on, "_part", "_block"]).drop("_part", "_block")


def splits(df: DataFrame, size: int) -> int:
    """How many splits of about ``size`` rows a table gives."""
    return 1 + df.count() // size
