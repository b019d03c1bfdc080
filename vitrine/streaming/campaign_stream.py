"""The streaming campaign job: demand ticks in, JSON sale messages out.

Each micro-batch of ticks is scored exactly like the batch as-of campaign:
every tick uses the snapshot in force at its time, read from the snapshot
table the model stream maintains.  Only the snapshots in force for the
batch's ticks are decoded.  Sales are published as one UTF-8 JSON object
each, to a target of the caller's choice, and a batch that runs again is
published only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import campaign as C
from vitrine.operators import model as model_ops
from vitrine.streaming import sinks


def score_ticks(
    ticks: DataFrame, snapshots: DataFrame, shoppers: DataFrame, catalog: DataFrame, rules: C.CampaignRules
) -> DataFrame:
    """As-of campaign sales of a set of ticks against a snapshot table."""
    validity = model_ops.snapshot_validity(snapshots)
    in_force = model_ops.model_as_of(ticks.select("tick_id", "tick_ts", "day_value"), validity)
    used = snapshots.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    impacts = model_ops.snapshot_impacts(used, scan=snapshots)
    return C.as_of_sales(in_force, shoppers, catalog, impacts, rules)


def start_campaign_stream(
    ticks: DataFrame,
    snapshots_of,
    shoppers: DataFrame,
    catalog: DataFrame,
    target: sinks.Target,
    checkpoint: str,
    rules: C.CampaignRules = C.CampaignRules(),
    available_now: bool = True,
):
    """Score a stream of ticks; ``snapshots_of(spark)`` reads the current snapshot table."""
    spark = ticks.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        sales = score_ticks(batch, snapshots_of(spark), shoppers, catalog, rules)
        sinks.publish(C.encode_sale_messages(sales), target, batch_id)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def published_sales(spark: SparkSession, target: sinks.Target) -> DataFrame:
    """The published messages parsed back to sale rows."""
    return C.decode_repeated_messages(sinks.published(spark, target))
