"""Readers for the retail tables.

Each table is one parquet dataset named ``<data_dir>/<name>.parquet``.  The
readers only declare the scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOPPERS = "shoppers"
PRODUCT_CATALOG = "product_catalog"
ORDER_LANDING = "order_landing"
MODEL_MESSAGES = "model_messages"
DEMAND_TICKS = "demand_ticks"
PRODUCT_FEED = "product_feed"
TABLE_SPECS = "table_specs"
PAST_ORDERS = "past_orders"

RETAIL_TABLES = (
    SHOPPERS,
    PRODUCT_CATALOG,
    ORDER_LANDING,
    MODEL_MESSAGES,
    DEMAND_TICKS,
    PRODUCT_FEED,
    TABLE_SPECS,
    PAST_ORDERS,
)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy scan of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOPPERS)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)


def order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LANDING)


def model_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_MESSAGES)


def demand_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEMAND_TICKS)


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_FEED)


def table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE_SPECS)


def past_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAST_ORDERS)
