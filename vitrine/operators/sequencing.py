"""Order-dependent scans that stay distributed.

A plain ``Window.orderBy(...)`` with no partition key moves every row into one
task.  The helpers here split the ordered domain into buckets (a day of event
time, or a block of sequence numbers): each bucket is scanned in its own
partition, and only one summary row per bucket goes through a global window.
Buckets are far fewer than rows, so the global step stays tiny while the row
work scales out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_DAY
from vitrine.session import work_root

_BUCKET = "_bucket"


def day_bucket(ts: Column) -> Column:
    """The epoch day of a timestamp, as a bucket number."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def block_bucket(n: Column, block: int = 1 << 16) -> Column:
    """The block of a sequence number, as a bucket number."""
    return F.floor(n / F.lit(block))


def lead_in_order(df: DataFrame, order_col: str, value_col: str, out_col: str, bucket: Column) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the next row in ``order_col`` order.

    ``order_col`` must be unique and ``bucket`` must be non-decreasing in it.
    The last row gets null.
    """
    framed = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(_BUCKET).orderBy(order_col)
    framed = framed.withColumn("_next_within", F.lead(value_col).over(within))
    heads = framed.groupBy(_BUCKET).agg(F.min_by(value_col, order_col).alias("_head"))
    # One row per bucket: the global step is over buckets, not rows.
    heads = heads.withColumn("_next_head", F.lead("_head").over(Window.orderBy(_BUCKET)))
    out = framed.join(heads.select(_BUCKET, "_next_head"), _BUCKET, "left")
    return out.withColumn(out_col, F.coalesce("_next_within", "_next_head")).drop(
        _BUCKET, "_next_within", "_next_head"
    )


def ordinal_in_order(df: DataFrame, order_col: str, out_col: str, bucket: Column) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row in ``order_col`` order.

    ``order_col`` must be unique and ``bucket`` non-decreasing in it.
    """
    framed = df.withColumn(_BUCKET, bucket)
    framed = framed.withColumn(
        "_rank_within", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(order_col))
    )
    sizes = framed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    out = framed.join(sizes.select(_BUCKET, "_offset"), _BUCKET, "left")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_rank_within")).cast("bigint")).drop(
        _BUCKET, "_rank_within", "_offset"
    )


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, bucket: Column
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows strictly earlier in
    ``order_col`` order (null for the first).  Rows that share an
    ``order_col`` value do not see each other.  Null values are ignored.
    """
    framed = df.withColumn(_BUCKET, bucket)
    within = (
        Window.partitionBy(_BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    )
    framed = framed.withColumn("_max_within", F.max(value_col).over(within))
    tops = framed.groupBy(_BUCKET).agg(F.max(value_col).alias("_top"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_max_before", F.max("_top").over(before))
    out = framed.join(tops.select(_BUCKET, "_max_before"), _BUCKET, "left")
    return out.withColumn(out_col, F.greatest("_max_within", "_max_before")).drop(
        _BUCKET, "_max_within", "_max_before"
    )


def as_of_interval_join(
    events: DataFrame,
    ts_col: str,
    intervals: DataFrame,
    from_col: str,
    to_col: str,
) -> DataFrame:
    """Left-join each event to the interval ``[from, to)`` containing its time.

    Intervals must not overlap; ``to`` null means open-ended.  The range
    condition is made an equi-join on epoch day: each interval is listed once
    per day it covers, so every event probes only its own day.  The listing is
    linear in intervals plus days spanned.
    """
    last_event_day = events.agg(F.max(day_bucket(F.col(ts_col)))).scalar()
    first_day = day_bucket(F.col(from_col))
    last_day = F.coalesce(
        day_bucket(F.col(to_col) - F.expr("INTERVAL 1 MICROSECOND")),
        F.greatest(first_day, last_event_day),
    )
    listed = intervals.withColumn(
        "_day", F.explode(F.sequence(first_day, F.greatest(first_day, last_day)))
    )
    keyed = events.withColumn("_day", day_bucket(F.col(ts_col)))
    cond = (
        (keyed["_day"] == listed["_day"])
        & (keyed[ts_col] >= listed[from_col])
        & (listed[to_col].isNull() | (keyed[ts_col] < listed[to_col]))
    )
    return keyed.join(listed, cond, "left").drop(keyed["_day"]).drop(listed["_day"])


def global_rank(df: DataFrame, order_cols: list[Column], out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in a total order.

    ``order_cols`` must order rows totally (end with a unique key).  Rows are
    range-partitioned on the order and sorted within partitions, so partition
    ``i`` holds only rows before those of partition ``i + 1``.  Each row's
    rank is its position in its partition plus the sizes of the earlier
    partitions; only one count per partition crosses partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # Range bounds come from sampling, which depends on input row order.  The
    # tagged rows are written once to the shared checkpoint folder so that
    # positions and partition sizes are read from the same partitioning, and
    # a lost executor re-reads them instead of re-sampling.
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within the partition in the lower 33.
    tagged = tagged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    out = tagged.join(F.broadcast(sizes.select("_pid", "_offset")), "_pid")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")).drop(
        "_pid", "_mono", "_pos", "_offset"
    )
