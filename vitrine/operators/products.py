"""Product feed: daily prices turned into validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day

from vitrine.operators.orders import daily_feed_prices


def product_price_history(feed: DataFrame) -> DataFrame:
    """One interval per run of equal consecutive daily prices per product.

    valid_from is the first dt_refe of the run, valid_to the dt_refe that
    starts the next run (null for the current one).  Days missing from the
    feed do not split a run.  Windows are per product, over its days.
    """
    daily = daily_feed_prices(feed)
    by_day = Window.partitionBy("product_id").orderBy("dt_refe")
    marked = daily.withColumn(
        "starts_run", ~F.coalesce(F.lag("price").over(by_day) == F.col("price"), F.lit(False))
    )
    starts = marked.filter("starts_run")
    return starts.select(
        "product_id",
        "price",
        F.col("dt_refe").alias("valid_from"),
        F.lead("dt_refe").over(by_day).alias("valid_to"),
    )


def price_change_impact(history: DataFrame, current: DataFrame) -> DataFrame:
    """Daily units and revenue before and after each feed price change.

    ``history`` holds price runs (product_id, price, valid_from, valid_to as
    yyyy-MM-dd text); ``current`` the current order lines.  A run covers its
    calendar days up to the day before the next run, the open run up to the
    last order day.  Lines are first summed per (product, UTC day), then each
    run is listed once per day it covers and joined on (product, day), so
    the lookup is an equi-join on a small table.
    """
    daily = current.groupBy("product_id", utc_day(F.col("order_date")).alias("day")).agg(
        F.sum("order_quantity").alias("units"),
        F.sum(F.col("product_price") * F.col("order_quantity")).alias("revenue"),
    )
    last_day = daily.agg(F.max("day")).scalar()
    runs = history.select(
        "product_id", "price", "valid_from",
        F.to_date("valid_from").alias("start"),
        F.coalesce(F.date_sub(F.to_date("valid_to"), 1), last_day).alias("end"),
    )
    listed = runs.select(
        "product_id", "valid_from",
        F.explode(F.when(F.col("end") >= F.col("start"), F.sequence("start", "end")).otherwise(F.array())).alias("day"),
    )
    per_run = listed.join(daily, ["product_id", "day"], "left").groupBy("product_id", "valid_from").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    stats = runs.join(per_run, ["product_id", "valid_from"], "left").select(
        "product_id", "valid_from", "price",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    by_run = Window.partitionBy("product_id").orderBy("valid_from")
    paired = stats.select(
        "*",
        F.lag("price").over(by_run).alias("old_price"),
        F.lag("n_days").over(by_run).alias("days_before"),
        F.lag("units").over(by_run).alias("units_before"),
        F.lag("revenue").over(by_run).alias("revenue_before"),
    ).filter(F.col("old_price").isNotNull())

    def per_day(total: str, days: str) -> Column:
        return F.when(F.col(days) > 0, F.col(total) / F.col(days))

    return paired.select(
        "product_id",
        F.col("valid_from").alias("change_date"),
        "old_price",
        F.col("price").alias("new_price"),
        "days_before",
        per_day("units_before", "days_before").alias("units_per_day_before"),
        per_day("revenue_before", "days_before").alias("revenue_per_day_before"),
        F.col("n_days").alias("days_after"),
        per_day("units", "n_days").alias("units_per_day_after"),
        per_day("revenue", "n_days").alias("revenue_per_day_after"),
    )
