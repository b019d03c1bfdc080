"""Learning the campaign model from order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_DAY, utc_day
from vitrine.operators import learning as LEARN
from vitrine.operators import model_parts
from vitrine.operators.orders import current_order_lines
from vitrine.session import run_path
from vitrine.sources import tables

TRAINING_SHARE = 0.65  # of the days that the orders span


def split_time(lines: DataFrame, share: float = TRAINING_SHARE) -> Column:
    """The start of the day behind the first ``share`` of the days that the orders span."""
    first, last = lines.agg(F.unix_micros(F.min("order_date")), F.unix_micros(F.max("order_date"))).first()
    if first is None:
        return F.lit(None).cast("timestamp")
    first_day, last_day = first // MICROS_PER_DAY, last // MICROS_PER_DAY
    return F.timestamp_micros(F.lit((first_day + round((last_day - first_day + 1) * share)) * MICROS_PER_DAY))


def learned_impacts(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Impacts of every shopper and buyer on every catalog product that the model has a slot for."""
    learned = LEARN.learn_impacts(lines, fitted_pseudo_count(lines), shoppers.select("customer_id"))
    return learned.join(catalog.select("product_id").distinct(), "product_id", "left_semi").select("customer_id", "product_id", "impact")


def learned_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn impacts from current order lines and write them as one table, ready for scoring.

    Columns: customer_id, product_id, impact.
    """
    lines = current_order_lines(tables.order_landing(spark, data_dir)).persist()
    path = run_path(spark, "learned_model")
    try:
        impacts = learned_impacts(lines, tables.shoppers(spark, data_dir), tables.product_catalog(spark, data_dir))
        impacts.write.parquet(path)
    finally:
        lines.unpersist()
    return spark.read.parquet(path)


def publish_learned_model(
    spark: SparkSession, data_dir: str, train_until: str = "2025-04-01", max_bytes: int = 100_000, target: str | None = None
) -> DataFrame:
    """Learn each customer's impacts from past orders, publish them as model messages and read the model back.

    Orders from ``train_until`` (00:00 UTC) on are left out.  The messages go to
    the folder ``target``, by default one in the work area, as publish_ts, seq
    and payload; publish_ts is ``train_until`` and seq the part's number.
    Columns: customer_id, product_id, impact, part.
    """
    path = target or run_path(spark, "published_model")
    start = F.timestamp_micros(F.unix_date(F.lit(train_until).cast("date")).cast("bigint") * MICROS_PER_DAY)
    past = tables.past_orders(spark, data_dir).filter(F.col("order_date") < start).dropDuplicates(["order_id", "product_id"])
    known = past.join(tables.shoppers(spark, data_dir).select("customer_id"), "customer_id", "left_semi")
    impacts = LEARN.learn_impacts(known).withColumn("impact", F.round("impact", 6))
    bodies = model_parts.model_bodies(impacts, f"learned {train_until}", max_bytes)
    bodies.select(start.alias("publish_ts"), F.col("part").alias("seq"), "payload").write.parquet(path)
    return model_parts.latest_complete_model(spark.read.parquet(path))


def fitted_pseudo_count(lines: DataFrame) -> Column:
    """The smoothing strength that best predicts the last orders from those before."""
    split = split_time(lines)
    return LEARN.choose_pseudo_count(lines.filter(F.col("order_date") < split), lines.filter(F.col("order_date") >= split))


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well impacts learned from the first orders rank the products each
    customer buys after them, against the population share alone.

    Returns one row: n_customers, model_hit_rate and prior_hit_rate, the
    share of held-out units whose product is the customer's top-scored one.
    """
    # The split falls on the start of a day, so units per customer, product and
    # day are all that the steps below need; they read them many times.
    day = F.timestamp_micros(F.unix_date(utc_day(F.col("order_date"))).cast("bigint") * MICROS_PER_DAY)
    units = F.sum(F.greatest("order_quantity", F.lit(0))).alias("order_quantity")
    path = run_path(spark, "holdout_units")
    current = current_order_lines(tables.order_landing(spark, data_dir))
    current.groupBy("customer_id", "product_id", day.alias("order_date")).agg(units).write.parquet(path)
    lines = spark.read.parquet(path)
    split = split_time(lines)
    train = lines.filter(F.col("order_date") < split)
    test = lines.filter((F.col("order_date") >= split) & (F.col("order_quantity") > 0))
    learned = LEARN.learn_impacts(train, fitted_pseudo_count(train))
    prior = LEARN.learn_impacts(train, pseudo_count=1e12)
    def top(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("customer_id").agg(F.max_by("product_id", F.struct("impact", F.col("product_id"))).alias(name))
    picks = top(learned, "model_pick").join(top(prior, "prior_pick"), "customer_id")
    held = test.join(picks, "customer_id")
    return held.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        (F.sum(F.when(F.col("product_id") == F.col("model_pick"), F.col("order_quantity")).otherwise(0)) / F.sum("order_quantity")).alias("model_hit_rate"),
        (F.sum(F.when(F.col("product_id") == F.col("prior_pick"), F.col("order_quantity")).otherwise(0)) / F.sum("order_quantity")).alias("prior_hit_rate"),
    )
