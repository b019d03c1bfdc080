"""The campaign as it happens: models and demand ticks arrive side by side, and sales go out.

A tick may only be scored with the model in force at its time, and that model is
final once the watermark of the model stream has reached the tick.  Ticks that
arrive earlier are held.  Both inputs run in one streaming query, so any arrival,
of a message or of a tick, can release what is waiting.

Everything is kept per batch id: held ticks, scored ticks and their sales are
folders that a rerun of the batch replaces, and a published batch is recognised
by its commit marker.  How messages and ticks interleave, and where the job is
stopped, therefore changes nothing in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import campaign as C
from vitrine.operators import model as model_ops
from vitrine.operators.sequencing import as_of_interval_join
from vitrine.streaming import model_stream, sinks

TICK_SCHEMA = "tick_id bigint, tick_ts timestamp, day_value bigint"
_WAITING_SCHEMA = f"{TICK_SCHEMA}, release_seq bigint"
_SCORED_SCHEMA = "tick_id bigint, release_seq bigint, model_seq bigint"
_SALES_SCHEMA = "tick_id bigint, customer_id string, product_id string, product_price double, order_quantity bigint"
HELD, RELEASED = "held", "released"


@dataclass(frozen=True)
class LivePaths:
    """Where one live campaign keeps its state and results."""

    root: str

    @property
    def model(self) -> model_stream.ModelStreamPaths:
        return model_stream.ModelStreamPaths(f"{self.root}/model")

    @property
    def ticks(self) -> str:
        return f"{self.root}/ticks"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def sales(self) -> str:
        return f"{self.root}/sales"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def with_release(ticks: DataFrame, progress: DataFrame) -> DataFrame:
    """Each tick with ``release_seq``, the first message published at or after its time, null for none yet.

    progress: the messages that moved the watermark.  Each one releases the
    ticks after the watermark before it, up to its own time.
    """
    after = F.expr("INTERVAL 1 MICROSECOND")
    earliest = ticks.agg(F.min("tick_ts")).scalar()
    reach = progress.select(
        F.col("seq").alias("release_seq"),
        F.coalesce(F.col("watermark") + after, F.least(earliest, F.col("publish_ts"))).alias("_from"),
        (F.col("publish_ts") + after).alias("_to"),
    )
    return as_of_interval_join(ticks, "tick_ts", reach, "_from", "_to").drop("_from", "_to")


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, shoppers: DataFrame, catalog: DataFrame,
    paths: LivePaths, target: sinks.Target, rules: C.CampaignRules,
) -> None:
    """Take in one micro-batch of messages and ticks, and score and publish the ticks it releases."""
    messages = batch.filter("seq is not null").select("publish_ts", "seq", "payload")
    model_stream.process_batch(spark, messages, batch_id, paths.model)
    columns = ["tick_id", "tick_ts", "day_value"]
    waiting = batch.filter("tick_id is not null").select(columns)
    if batch_id:
        waiting = waiting.unionByName(sinks.read_kind(spark, paths.ticks, HELD, _WAITING_SCHEMA, batch_id - 1).select(columns))
    found = with_release(waiting, model_stream.progress_table(spark, paths.model)).select(*columns, "release_seq")
    sinks.write_batch_parts(found.withColumn(sinks.KIND_COLUMN, F.when(F.col("release_seq").isNull(), HELD).otherwise(RELEASED)), paths.ticks, batch_id)

    released = sinks.read_kind(spark, paths.ticks, RELEASED, _WAITING_SCHEMA, batch_id)
    if released.isEmpty():
        return
    snapshots = model_stream.snapshot_table(spark, paths.model)
    in_force = model_ops.model_as_of(released, model_ops.snapshot_validity(snapshots))
    used = snapshots.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    sales = C.as_of_sales(in_force, shoppers, catalog, model_ops.snapshot_impacts(used, scan=snapshots), rules)
    sinks.write_batch(in_force.select("tick_id", "release_seq", F.col("seq").alias("model_seq")), paths.scored, batch_id)
    sinks.write_batch(sales.select(C.SALE_COLUMNS), paths.sales, batch_id)
    sinks.publish(C.encode_sale_messages(sinks.read_sink(spark, paths.sales, _SALES_SCHEMA, only=batch_id)), target, batch_id)


def start_live_campaign(
    messages: DataFrame, ticks: DataFrame, shoppers: DataFrame, catalog: DataFrame,
    paths: LivePaths, target: sinks.Target, rules: C.CampaignRules = C.CampaignRules(), available_now: bool = True,
):
    """Start the job on streams of model messages (publish_ts, seq, payload) and ticks (tick_id, tick_ts, day_value)."""
    spark = messages.sparkSession
    both = messages.select("publish_ts", "seq", "payload").unionByName(ticks.select("tick_id", "tick_ts", "day_value"), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, shoppers, catalog, paths, target, rules)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def tick_report(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """One row per scored tick: what released it, its model, and its sales."""
    ticks = sinks.read_sink(spark, paths.scored, _SCORED_SCHEMA)
    totals = sinks.read_sink(spark, paths.sales, _SALES_SCHEMA).groupBy("tick_id").agg(
        F.count("*").alias("n"), F.count_distinct("customer_id").alias("customers"), F.sum("product_price").alias("price")
    )
    return ticks.join(totals, "tick_id", "left").select(
        "tick_id", "release_seq", "model_seq",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("price", F.lit(0.0)).alias("sum_price"),
    )
