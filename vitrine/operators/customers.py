"""Shopper records: current record per customer, contactability and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOPPER_COLUMNS = ["customer_id", "customer_name", "customer_email", "created_at", "seed"]

# Outer white space as Unicode defines it, plus the ASCII separators that
# Python's str.strip also removes.
_OUTER_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_outer_space(text: Column) -> Column:
    """Text without leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def latest_shopper_record(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id: latest created_at (null oldest), then greatest
    email, seed and name (nulls lowest, text by code point).  Values unchanged."""
    best = shoppers.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "customer_email", "seed", "customer_name")).alias("w")
    )
    return best.select(
        "customer_id",
        F.col("w.customer_name").alias("customer_name"),
        F.col("w.customer_email").alias("customer_email"),
        F.col("w.created_at").alias("created_at"),
        F.col("w.seed").alias("seed"),
    )


def normalized_email(email: Column) -> Column:
    """An email trimmed of outer white space and lower-cased."""
    return F.lower(strip_outer_space(email))


def is_usable_email(email: Column) -> Column:
    """Non-empty, exactly one '@' with text on both sides, and a '.' in the domain."""
    at_count = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    domain = F.substring_index(email, "@", -1)
    local = F.substring_index(email, "@", 1)
    return F.coalesce(
        (F.length(email) > 0)
        & (at_count == 1)
        & (F.length(local) > 0)
        & (F.length(domain) > 0)
        & domain.contains("."),
        F.lit(False),
    )


def contactable_customers(current: DataFrame) -> DataFrame:
    """Current customers with a usable normalized email, and its domain."""
    emails = current.select("customer_id", normalized_email(F.col("customer_email")).alias("email"))
    usable = emails.filter(is_usable_email(F.col("email")))
    return usable.select("customer_id", "email", F.substring_index("email", "@", -1).alias("domain"))


def duplicate_customer_report(shoppers: DataFrame) -> DataFrame:
    """Customer ids with more than one row; exact repeats vs conflicting rows."""
    distinct_rows = shoppers.groupBy(*SHOPPER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("customer_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    dupes = per_id.filter(F.col("n_rows") > 1)
    return dupes.select("customer_id", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))


def seed_distribution(current: DataFrame) -> DataFrame:
    """Current customers per propensity band of ten, with emailable and day-10-eligible counts."""
    band = (F.floor(F.col("seed") / F.lit(10)) * F.lit(10)).cast("bigint")
    has_email = F.coalesce(F.length(strip_outer_space(F.col("customer_email"))) > 0, F.lit(False))
    return current.groupBy(band.alias("seed_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.count(F.when(has_email, 1)).cast("bigint").alias("n_with_email"),
        F.count(F.when(F.col("seed") > 100, 1)).cast("bigint").alias("n_eligible_day10"),
    )


def customers_without_orders(shoppers: DataFrame, landing: DataFrame) -> DataFrame:
    """Shopper ids that appear on no landing line (exact text)."""
    buyers = landing.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    ids = shoppers.select("customer_id").distinct()
    return ids.join(buyers, "customer_id", "left_anti")


def orphan_order_lines(current: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current lines whose customer or product is unknown, flagged which."""
    known_customers = shoppers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    known_products = catalog.select("product_id").withColumn("_p", F.lit(True))
    flagged = current.join(known_customers, "customer_id", "left").join(known_products, "product_id", "left")
    out = flagged.select(
        "order_id", "product_id", "customer_id",
        F.col("_c").isNull().alias("unknown_customer"),
        F.col("_p").isNull().alias("unknown_product"),
    )
    return out.filter(F.col("unknown_customer") | F.col("unknown_product"))
