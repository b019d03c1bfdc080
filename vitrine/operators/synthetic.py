"""Reproducible retail datasets: customers, products, sampled orders and baskets.

Every random choice is a seeded hash of the row's own keys
(``vitrine.functions.draws``), so the same inputs and seed give the same
rows on any partitioning and after any retry.  Sizes are parameters
(by default 500 orders of up to nine products from the ten smallest ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_SECOND, utc_timestamp
from vitrine.functions.draws import HASH_SPACE, seeded_hash, uniform_cents, uniform_int

DEFAULT_SEED = 42
CREATED_AT = "2025-05-01T00:00:00Z"
FIRST_ORDER_AT = "2025-05-01T09:00:00Z"
HASH_RANGES = 1 << 16  # ranges of the sampling hash whose ids are counted
MAX_BASKET = 9


def order_id(i) -> F.Column:
    return F.format_string("%09d", i)


def generate_customers(shoppers: DataFrame, domain: str = "example.com", seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in customer rows for every distinct customer id."""
    ids = shoppers.select("customer_id").distinct()
    propensity = uniform_int(0, 100, seed, "seed", F.col("customer_id"))
    rows = ids.select("customer_id", propensity.alias("seed"))
    return rows.select(
        "customer_id",
        F.concat(F.lit("Cliente "), F.col("customer_id")).alias("customer_name"),
        F.when(
            F.col("seed") < 75,
            F.concat(F.lit("cliente_"), F.col("customer_id"), F.lit("@" + domain)),
        ).otherwise(F.lit("")).alias("customer_email"),
        utc_timestamp(CREATED_AT).alias("created_at"),
        "seed",
    )


def generate_products(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in product rows for every distinct product id; prices 10.00..100.00."""
    ids = catalog.select("product_id").distinct()
    return ids.select(
        "product_id",
        F.concat(F.lit("Produto "), F.col("product_id")).alias("product_name"),
        uniform_cents(10.0, 100.0, seed, "price", F.col("product_id")).alias("product_price"),
    )


def sample_customers(shoppers: DataFrame, k: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """An exact-size sample of distinct customer ids without replacement.

    Ids are put in a random order by their seeded hash (ties by id); the
    i-th id of that order goes to order i.  Every k-subset is equally likely
    as far as the hash is uniform.

    Ids are counted per hash range first.  Only the ranges up to the one in
    which the k-th id falls are then sorted, each by itself.
    """
    ids = shoppers.select("customer_id").distinct()
    keyed = ids.select("customer_id", seeded_hash(seed, "sample", F.col("customer_id")).alias("h"))
    keyed = keyed.withColumn("range", F.floor(F.col("h") / (HASH_SPACE // HASH_RANGES)))
    counted = keyed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")  # over one row a range
    needed = counted.select("range", before.alias("before")).filter(F.col("before") < k)
    place = F.row_number().over(Window.partitionBy("range").orderBy("h", "customer_id")) - 1
    ranked = keyed.join(F.broadcast(needed), "range").withColumn("i", F.col("before") + place).filter(F.col("i") < k)
    return ranked.select(order_id(F.col("i")).alias("order_id"), "customer_id", F.col("i").cast("bigint").alias("i"))


def basket_products(catalog: DataFrame, m: int = 10) -> F.Column:
    """The ``m`` smallest distinct product ids, as a scalar array."""
    ids = catalog.select("product_id").distinct().orderBy("product_id").limit(m)
    return ids.select(F.array_sort(F.collect_list("product_id"))).scalar()


def expand_baskets(
    spark: SparkSession, catalog: DataFrame, k: int = 500, m: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each order i in 0..k-1 gets 0..9 distinct products, one row per line.

    A basket of size n is the first n products after shuffling them by a
    seeded hash of (order, product), so every n-subset is equally likely.
    """
    orders = spark.range(k).select(F.col("id").alias("i"), basket_products(catalog, m).alias("_products"))
    size = uniform_int(0, MAX_BASKET, seed, "size", F.col("i"))
    shuffled = F.array_sort(
        F.transform(
            F.col("_products"),
            lambda p: F.struct(seeded_hash(seed, "basket", F.col("i"), p).alias("h"), p.alias("product_id")),
        )
    )
    picked = orders.select("i", F.slice(shuffled, 1, size.cast("int")).alias("basket"))
    lines = picked.select("i", F.explode("basket").alias("p"))
    return lines.select(order_id(F.col("i")).alias("order_id"), F.col("p.product_id").alias("product_id"), "i")


def price_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each line's unit price; fail on a product id that is missing or repeated."""
    counted = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("product_price").alias("product_price")
    )
    checked = counted.select(
        "product_id",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("product id repeated: "), F.col("product_id"))))
        .otherwise(F.col("product_price"))
        .alias("product_price"),
    )
    joined = lines.join(checked, "product_id", "left")
    # A filter, since Spark drops checks inside columns that nobody reads.
    missing = F.raise_error(F.concat(F.lit("product missing from products: "), F.col("product_id")))
    joined = joined.filter(F.when(F.col("product_price").isNull(), missing.cast("boolean")).otherwise(True))
    return joined.select("order_id", "product_id", "product_price", *[c for c in lines.columns if c not in ("order_id", "product_id")])


def generate_orders(
    spark: SparkSession,
    shoppers: DataFrame,
    catalog: DataFrame,
    prices: DataFrame,
    n_orders: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Order lines: sampled customers, random baskets, prices from ``prices``,
    quantities 1..5 and order i placed at 09:00 UTC plus i minutes."""
    sample = sample_customers(shoppers, n_orders, seed)
    baskets = expand_baskets(spark, catalog, n_orders, 10, seed)
    priced = price_order_lines(baskets.select("order_id", "product_id"), prices)
    lines = priced.join(sample, "order_id")
    start = utc_timestamp(FIRST_ORDER_AT)
    return lines.select(
        "order_id",
        "customer_id",
        "product_id",
        "product_price",
        uniform_int(1, 5, seed, "qty", F.col("i"), F.col("product_id")).alias("order_quantity"),
        F.timestamp_micros(F.unix_micros(start) + F.col("i") * F.lit(60 * MICROS_PER_SECOND)).alias("order_date"),
    )
