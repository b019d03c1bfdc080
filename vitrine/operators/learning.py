"""Learning campaign impacts from order history.

The impact of product p for customer c is the customer's smoothed share of
units on p:

    impact(c, p) = (units(c, p) + k * share(p)) / (units(c) + k)

where share(p) is p's share of all units and k a pseudo-count.  A customer
with little history stays near the population share; a loyal buyer of p
moves towards 1.  Values lie in [0, 1], the model's usual range.  Only
products in the model's slots (``00``..``09``) are scored.

Scoring takes the learned table as it is; ``model_parts`` publishes it as messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.messages import MODEL_WIDTH

DEFAULT_PSEUDO_COUNT = 5.0


def slot_products() -> Column:
    return F.array(*[F.lit(f"{j:02d}") for j in range(MODEL_WIDTH)])


SLOT_IDS = [f"{j:02d}" for j in range(MODEL_WIDTH)]


def _units(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("order_quantity") > 0).groupBy("customer_id", "product_id").agg(
        F.sum("order_quantity").alias("u")
    )


def _slot_shares(units: DataFrame) -> DataFrame:
    """Each slot product's share of all units: at most MODEL_WIDTH rows."""
    per_product = units.groupBy("product_id").agg(F.sum("u").alias("pu"))
    # One row per product id: the total is a window over a small table.
    shares = per_product.withColumn("share", F.col("pu") / F.sum("pu").over(Window.partitionBy(F.lit(1))))
    return shares.filter(F.col("product_id").isin(*SLOT_IDS)).select("product_id", "share")


def learn_impacts(
    lines: DataFrame, pseudo_count: float | Column = DEFAULT_PSEUDO_COUNT, customers: DataFrame | None = None
) -> DataFrame:
    """customer_id, product_id, impact for every customer with units and every slot product.

    ``customers`` (customer_id) adds customers without orders, who get the population share.
    """
    units = _units(lines)
    totals = units.groupBy("customer_id").agg(F.sum("u").alias("total"))
    if customers is not None:
        known = customers.filter(F.col("customer_id").isNotNull()).select("customer_id", F.lit(0).cast("bigint").alias("total"))
        totals = totals.unionByName(known).groupBy("customer_id").agg(F.max("total").alias("total"))
    grid = totals.select("customer_id", "total", F.explode(slot_products()).alias("product_id"))
    scored = grid.join(units, ["customer_id", "product_id"], "left").join(
        F.broadcast(_slot_shares(units)), "product_id", "left"
    )
    k = pseudo_count if isinstance(pseudo_count, Column) else F.lit(float(pseudo_count))
    bought = F.coalesce(F.col("u"), F.lit(0))
    prior = F.coalesce(F.col("share"), F.lit(0.0))
    return scored.select(
        "customer_id", "product_id", ((bought + k * prior) / (F.col("total") + k)).alias("impact")
    )


PSEUDO_COUNT_GRID = (0.5, 2.0, 5.0, 20.0, 100.0, 1_000.0, 1e6)


def choose_pseudo_count(train: DataFrame, test: DataFrame, grid=PSEUDO_COUNT_GRID) -> Column:
    """The pseudo-count with the best held-out log-likelihood, as a scalar.

    For each candidate k, held-out units of slot products by customers seen
    in training are scored by log(impact_k).  Everything is one aggregation
    over (customer, product) unit counts, with the grid as an array.
    """
    train_units = _units(train)
    totals = train_units.groupBy("customer_id").agg(F.sum("u").alias("total"))
    held = _units(test.filter(F.col("product_id").isin(*SLOT_IDS))).withColumnRenamed("u", "h")
    scored = (
        held.join(totals, "customer_id")
        .join(F.broadcast(_slot_shares(train_units)), "product_id")
        .join(train_units, ["customer_id", "product_id"], "left")
        .select("h", "total", "share", F.coalesce("u", F.lit(0)).alias("u"),
                F.explode(F.array(*[F.lit(float(k)) for k in grid])).alias("k"))
    )
    fit = scored.groupBy("k").agg(
        F.sum(F.col("h") * F.log((F.col("u") + F.col("k") * F.col("share")) / (F.col("total") + F.col("k")))).alias("ll")
    )
    return fit.select(F.max_by("k", "ll")).scalar()
