"""Streaming jobs over landing order lines, one load date per micro-batch.

* De-duplication of exact repeats compares a batch with the lines passed on
  before.  Copies share their load date, so only those of the same load dates
  are read, and no state grows with the table.
* Hourly revenue uses a watermark one hour behind the latest order_date of
  earlier load dates; an hour is late when it ends at or before it, and is
  emitted once the watermark of a later load date passes its end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_HOUR, floor_to
from vitrine.operators.orders import LANDING_COLUMNS
from vitrine.operators.partitioning import by_key
from vitrine.streaming import sinks

LANDING_SCHEMA = (
    "order_id string, customer_id string, product_id string, product_price double, "
    "order_quantity bigint, order_date timestamp, dt_refe_crga string"
)
_FOLDER = "load_day"  # lines are stored in a folder for each load date
_STORED_SCHEMA = f"{LANDING_SCHEMA}, {_FOLDER} string"


def start_dedup_stream(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the landing de-duplication stream: each distinct line once, however far apart its copies arrive.

    A batch that runs again replaces its own output, so stops and restarts
    neither lose nor repeat a line.  ``passed_lines`` reads the result.
    """
    spark = lines.sparkSession
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: new_lines(spark, batch, batch_id, out_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def passed_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """The distinct lines that a de-duplication stream has passed on so far."""
    return sinks.read_sink(spark, out_path, _STORED_SCHEMA).select(*LANDING_COLUMNS)


def start_revenue_stream(lines: DataFrame, root: str, available_now: bool = True):
    """Hourly revenue of landing lines whose load dates arrive in ascending order.

    Spark's own watermark judges late rows against the previous batch, while
    the rule here goes by load date, so the job keeps its state in
    ``foreachBatch``: the distinct lines so far, by load date, the latest
    order_date of each load date, and the open hours' partial sums.  A load
    date may come in one batch or in many; the hours are the same.  State and
    outputs are versioned by batch id, so reruns and restarts are exact.
    """
    spark = lines.sparkSession
    paths = RevenuePaths(root)
    writer = lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda batch, batch_id: process_revenue_batch(spark, batch, batch_id, paths)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@dataclass(frozen=True)
class RevenuePaths:
    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


HOUR_SCHEMA = "hour_start timestamp, n_lines bigint, units bigint, revenue double"
_PART_SCHEMA = HOUR_SCHEMA + ", dt_refe_crga string, top timestamp"
CLOSED, OPEN, META = "closed", "open", "meta"


def new_lines(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's distinct lines that no earlier batch had, written once per batch.

    Exact repeats share their load date, so only the folders of the load
    dates in the batch are read.
    """
    # A folder name cannot tell an empty load date from none, hence the prefix.
    day = F.coalesce(F.concat(F.lit("day "), F.col("dt_refe_crga")), F.lit("none"))
    dated = batch.select(*LANDING_COLUMNS, day.alias(_FOLDER))
    days = [r[0] for r in dated.select(_FOLDER).distinct().collect()]  # a few per batch
    seen = sinks.read_sink(spark, root, _STORED_SCHEMA, before=batch_id).filter(F.col(_FOLDER).isin(days))
    both = dated.withColumn("_seen", F.lit(0)).unionByName(seen.withColumn("_seen", F.lit(1)))
    # Dealt out first, so that neither reading nor comparing holds more lines at once when load dates grow.
    both = by_key(both, *LANDING_COLUMNS, _FOLDER, sources=[batch, seen])
    fresh = both.groupBy(*LANDING_COLUMNS, _FOLDER).agg(F.max("_seen").alias("_seen")).filter("_seen = 0").drop("_seen")
    sinks.write_batch(fresh, root, batch_id, partition_by=_FOLDER)
    return sinks.read_sink(spark, root, _STORED_SCHEMA, only=batch_id).select(*LANDING_COLUMNS)


def process_revenue_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: RevenuePaths) -> None:
    """Advance the hourly revenue by one micro-batch."""
    lines = new_lines(spark, batch.filter(F.col("dt_refe_crga") != F.lit("")), batch_id, paths.lines)
    tops = lines.groupBy("dt_refe_crga").agg(F.max("order_date").alias("top"))
    open_hours = spark.createDataFrame([], HOUR_SCHEMA)
    if batch_id > 0:
        tops = tops.unionByName(sinks.read_kind(spark, paths.batches, META, _PART_SCHEMA, batch_id - 1).select("dt_refe_crga", "top"))
        open_hours = sinks.read_kind(spark, paths.batches, OPEN, _PART_SCHEMA, batch_id - 1).select(*open_hours.columns)
    # One row per load date: its watermark is an hour before the latest order_date of all earlier dates.
    tops = tops.groupBy("dt_refe_crga").agg(F.max("top").alias("top"))
    earlier = Window.orderBy("dt_refe_crga").rowsBetween(Window.unboundedPreceding, -1)
    marks = tops.withColumn("watermark", F.max("top").over(earlier) - F.expr("INTERVAL 1 HOUR"))
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    marked = lines.join(F.broadcast(marks.select("dt_refe_crga", "watermark")), "dt_refe_crga").withColumn(
        "hour_start", floor_to(F.col("order_date"), MICROS_PER_HOUR)
    )
    on_time = marked.filter(F.col("watermark").isNull() | (hour_end > F.col("watermark")))
    counted = on_time.filter(F.col("product_price").isNotNull() & F.col("order_quantity").isNotNull())
    partial = counted.select(
        "hour_start", F.lit(1).cast("bigint").alias("n_lines"), F.col("order_quantity").alias("units"),
        (F.col("product_price") * F.col("order_quantity")).alias("revenue"),
    )
    merged = partial.unionByName(open_hours).groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("n_lines", "units", "revenue")])
    # No later line can be on time for an hour that the latest load date's watermark has passed.
    passed = marks.agg(F.max_by("watermark", "dt_refe_crga")).scalar()
    closed = F.coalesce(hour_end <= passed, F.lit(False))
    hours = merged.withColumn(sinks.KIND_COLUMN, F.when(closed, F.lit(CLOSED)).otherwise(F.lit(OPEN)))
    meta = tops.withColumn(sinks.KIND_COLUMN, F.lit(META))
    sinks.write_batch_parts(hours.unionByName(meta, allowMissingColumns=True), paths.batches, batch_id)


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours emitted so far."""
    return sinks.read_kind(spark, RevenuePaths(root).batches, CLOSED, _PART_SCHEMA).select(
        "hour_start", "n_lines", "units", "revenue"
    )
