"""Order lines: from raw landing lines to current lines and sales analytics.

Landing lines repeat (files loaded twice) and get corrected (the same order
and product again with another quantity and a later load date).  The
*current* lines keep one line per natural key ``(order_id, product_id)``:
the one with the greatest load date, then quantity, then price.  That choice
is a maximum over a total order, so merging load dates one at a time in any
order gives the same table as merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_DAY, date_text, utc_day, utc_day_text
from vitrine.operators.partitioning import by_key
from vitrine.operators.sequencing import global_rank

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "product_price", "order_quantity", "order_date",
]
LANDING_COLUMNS = ORDER_COLUMNS + ["dt_refe_crga"]
KEY = ["order_id", "product_id"]

# Ordering of competing lines for one key: later load, then more units, then
# higher price; the remaining columns only make the order total.
_PRECEDENCE = ["load_date", "order_quantity", "product_price", "customer_id", "order_date"]


def complete_lines(landing: DataFrame) -> DataFrame:
    """Landing lines with every order column present, load date as ``load_date``."""
    return landing.dropna(how="any", subset=ORDER_COLUMNS).select(
        *ORDER_COLUMNS, F.col("dt_refe_crga").alias("load_date")
    )


def pick_current(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """One line per (order_id, product_id): the winner under the precedence.

    Lines are hash-partitioned on the order first; this aggregation and later
    ones per order reuse that partitioning, so there is still one shuffle.  The
    aggregation sorts its partition, so a large table gets more of them.
    ``source`` is the table behind ``lines``, when that is quicker to count.
    """
    keyed = by_key(lines, "order_id", sources=[source if source is not None else lines])
    best = keyed.groupBy(*KEY).agg(F.max(F.struct(*_PRECEDENCE)).alias("w"))
    return best.select(
        "order_id",
        F.col("w.customer_id").alias("customer_id"),
        "product_id",
        F.col("w.product_price").alias("product_price"),
        F.col("w.order_quantity").alias("order_quantity"),
        F.col("w.order_date").alias("order_date"),
        F.col("w.load_date").alias("load_date"),
    )


def beats(new: str, old: str) -> Column:
    """Whether the line in alias ``new`` takes a key over from the one in alias ``old``, or finds none there."""
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in _PRECEDENCE])
    return F.col(f"{old}.order_id").isNull() | (order(new) > order(old))


def current_order_lines(landing: DataFrame) -> DataFrame:
    """The current order lines: one per key, with the surviving load_date."""
    return pick_current(complete_lines(landing), landing)


def with_order_day(lines: DataFrame) -> DataFrame:
    """Add order_day, the UTC date of order_date as yyyy-MM-dd text."""
    return lines.withColumn("order_day", utc_day_text(F.col("order_date")))


def line_revenue() -> Column:
    """A line's revenue: unit price times quantity."""
    return F.col("product_price") * F.col("order_quantity")


def daily_revenue(current: DataFrame) -> DataFrame:
    """Per (order_day, product_id): distinct orders, units and revenue."""
    return with_order_day(current).groupBy("order_day", "product_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )


def customer_order_summary(current: DataFrame) -> DataFrame:
    # The distinct count is planned in two phases keyed first by
    # (customer_id, order_id), so a heavy customer is spread over tasks.
    """Per customer: distinct orders, lines, units, revenue, first and last order time."""
    return current.groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def top_customers_by_revenue(current: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` customers by revenue; ties by customer_id ascending."""
    per_customer = current.groupBy("customer_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
    )
    # A top-k: each partition keeps its best rows, then one small merge.
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(top_n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("bigint"),
    )
    return ranked.select("rank", "customer_id", "revenue", "n_orders")


def top_products_per_day(current: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` products by units on each order day; ties by product_id ascending."""
    units = with_order_day(current).groupBy("order_day", "product_id").agg(
        F.sum("order_quantity").cast("bigint").alias("units")
    )
    w = Window.partitionBy("order_day").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= top_n).select("order_day", "rank", "product_id", "units")


def basket_size_distribution(current: DataFrame) -> DataFrame:
    """Orders per basket size (distinct products in the order), with their share of all orders."""
    sizes = current.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))
    counts = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy(F.lit(1)))
    # One row per basket size: the total is over a handful of rows.
    return counts.select(
        F.col("basket_size").cast("bigint").alias("basket_size"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        (F.col("n_orders") / total).alias("share"),
    )


def product_pair_affinity(current: DataFrame) -> DataFrame:
    """Support, confidence and lift of products bought in the same order.

    Orders are reduced to their baskets (sorted product lists), and every task
    counts the pairs of its own baskets, so only one count per pair leaves it.
    A product also pairs with itself: that is the number of orders with it.
    """
    baskets = current.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    first = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("basket", F.col("place") + 1, F.size("basket"))).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))
    alone = F.when(F.col("product_a") == F.col("product_b"), F.col("n_both"))
    out = counts.select(
        "product_a", "product_b", "n_both",
        F.max(alone).over(Window.partitionBy("product_a")).alias("n_a"),
        F.max(alone).over(Window.partitionBy("product_b")).alias("n_b"),
    ).filter("product_a <> product_b")
    n = baskets.agg(F.count(F.lit(1))).scalar().cast("double")
    support = F.col("n_both") / n
    return out.select(
        "product_a",
        "product_b",
        F.col("n_both").cast("bigint").alias("n_both"),
        support.alias("support"),
        (F.col("n_both") / F.col("n_a")).alias("confidence"),
        (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"),
    )


def price_mismatch_lines(current: DataFrame, catalog: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines of catalog products paid more than ``tolerance`` away from the catalog price."""
    prices = catalog.select("product_id", F.col("product_price").alias("catalog_price"))
    joined = current.join(prices, "product_id")
    off = joined.filter(F.abs(F.col("product_price") - F.col("catalog_price")) > F.lit(tolerance))
    return off.select(
        "order_id",
        "product_id",
        F.col("product_price").alias("paid_price"),
        "catalog_price",
        (F.lit(1.0) - F.try_divide(F.col("product_price"), F.col("catalog_price"))).alias("discount_rate"),
    )


def daily_feed_prices(feed: DataFrame) -> DataFrame:
    """One price per (product_id, dt_refe): latest load, then highest price."""
    priced = feed.filter(F.col("price").isNotNull())
    best = priced.groupBy("product_id", "dt_refe").agg(
        F.max(F.struct("dt_refe_crga", "price")).alias("w")
    )
    return best.select("product_id", "dt_refe", F.col("w.price").alias("price"))


def order_price_asof_feed(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Each current line with the feed price in force on its order day.

    The feed's validity ranges are listed once per product and day they
    cover, so the as-of lookup is an equi-join on (product_id, day).
    """
    daily = daily_feed_prices(feed).withColumn("from_day", F.to_date("dt_refe"))
    w = Window.partitionBy("product_id").orderBy("from_day")
    ranges = daily.withColumn("next_day", F.lead("from_day").over(w))
    lines = current.withColumn("day", utc_day(F.col("order_date")))
    last_day = lines.agg(F.max("day")).scalar()
    end = F.coalesce(F.date_sub(F.col("next_day"), 1), F.greatest(F.col("from_day"), last_day))
    listed = ranges.select(
        "product_id", "dt_refe", "price",
        F.explode(F.sequence(F.col("from_day"), F.greatest(F.col("from_day"), end))).alias("day"),
    )
    joined = lines.join(listed.select("product_id", "day", "dt_refe", "price"), ["product_id", "day"], "left")
    return joined.select(
        "order_id",
        "product_id",
        "order_date",
        F.col("product_price").alias("paid_price"),
        F.col("price").alias("feed_price"),
        F.col("dt_refe").alias("feed_date"),
    )


def cohort_retention(current: DataFrame) -> DataFrame:
    """Customers of each first-order-day cohort active on each later day."""
    active = current.select("customer_id", utc_day(F.col("order_date")).alias("day")).distinct()
    first = active.groupBy("customer_id").agg(F.min("day").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    tagged = active.join(first, "customer_id")
    counts = tagged.groupBy("cohort", F.datediff("day", "cohort").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    out = counts.join(sizes, "cohort")
    return out.select(
        date_text(F.col("cohort")).alias("cohort_day"),
        F.col("day_offset").cast("bigint").alias("day_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("n_active").cast("bigint").alias("n_active"),
    )


def rfm_segments(current: DataFrame, as_of_micros: int) -> DataFrame:
    """Recency, frequency and monetary scores in 1..5 per customer.

    Ranks are global over all customers; ``global_rank`` computes them with
    range partitioning instead of a single-task window.
    """
    per_customer = current.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.sum(line_revenue()).alias("monetary"),
    )
    recency = F.floor((F.lit(as_of_micros) - F.unix_micros("last_order")) / F.lit(MICROS_PER_DAY))
    base = per_customer.select(
        "customer_id", recency.cast("bigint").alias("recency_days"), "frequency", "monetary"
    )
    n = base.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], "r_rank")
    ranked = global_rank(ranked, [F.col("frequency").asc(), F.col("customer_id").asc()], "f_rank")
    ranked = global_rank(ranked, [F.col("monetary").asc(), F.col("customer_id").asc()], "m_rank")

    def score(rank: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - F.lit(1)) / n)).cast("bigint")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("r_rank").alias("r_score"), score("f_rank").alias("f_score"), score("m_rank").alias("m_score"),
    )


def order_values(current: DataFrame) -> DataFrame:
    """One value per order: the sum of price x quantity over its lines, with its day."""
    return current.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("order_value"),
        F.min("order_date").alias("order_date"),
    )


def order_line_dedup(landing: DataFrame) -> DataFrame:
    """One copy of each distinct landing line (nulls equal, text exact)."""
    return landing.select(*LANDING_COLUMNS).distinct()


def late_order_arrivals(landing: DataFrame) -> DataFrame:
    """Distinct lines loaded after their UTC order day, with the delay in whole days."""
    lines = landing.select(*LANDING_COLUMNS).distinct()
    day = utc_day_text(F.col("order_date"))
    late = lines.filter((F.col("dt_refe_crga") != F.lit("")) & (F.col("dt_refe_crga") > day))
    return late.select(
        "order_id",
        "product_id",
        "order_date",
        "dt_refe_crga",
        F.datediff(F.to_date("dt_refe_crga"), utc_day(F.col("order_date"))).cast("bigint").alias("days_late"),
    )


def landing_quality_report(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per load date: repeated, late, corrected, unknown-product and zero-quantity lines.

    Lines are shuffled once, by order; copies, the lines of a key and its
    variants over all load dates are then counted where they are.
    """
    lines = by_key(landing.select(*LANDING_COLUMNS), "order_id", sources=[landing])
    copies = lines.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    counted = lambda condition: F.sum(F.when(condition, F.col("copies")).otherwise(0))
    keys = copies.groupBy(F.col("dt_refe_crga").alias("load_date"), *KEY).agg(
        F.sum("copies").alias("n_lines"),
        F.sum(F.col("copies") - F.lit(1)).alias("n_repeats"),
        counted(F.col("dt_refe_crga") > utc_day_text(F.col("order_date"))).alias("n_late"),
        counted(F.col("order_quantity") == 0).alias("n_zero_qty"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    named = F.col("load_date").isNotNull() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    corrected = named & (F.sum("n_variants").over(Window.partitionBy(*KEY)) >= 2)
    known = catalog.select("product_id", F.lit(True).alias("known"))
    flagged = keys.withColumn("corrected", corrected).join(known, "product_id", "left")
    unknown = F.col("product_id").isNotNull() & F.col("known").isNull()
    totals = flagged.groupBy("load_date").agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_repeats", "n_late", "n_zero_qty")],
        F.sum(F.when(unknown, F.col("n_lines")).otherwise(0)).alias("n_unknown_product"),
        F.count_if("corrected").alias("n_corrections"),
    )
    counts = ("n_lines", "n_repeats", "n_late", "n_unknown_product", "n_zero_qty", "n_corrections")
    return totals.select("load_date", *[F.col(c).cast("bigint").alias(c) for c in counts])


def reprice_landing_lines(landing: DataFrame, catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Each landing line with a product id, with its catalog price (null when unknown).

    With ``strict`` the job fails instead when a product id is not in the catalog."""
    lines = landing.filter(F.col("product_id").isNotNull())
    prices = catalog.select("product_id", F.col("product_price").alias("catalog_price"))
    joined = lines.join(prices, "product_id", "left")
    if strict:
        # A filter, since Spark drops checks inside columns that nobody reads.
        unknown = F.raise_error(F.concat(F.lit("unknown product id: "), F.col("product_id")))
        joined = joined.filter(F.when(F.col("catalog_price").isNull(), unknown.cast("boolean")).otherwise(True))
    return joined.select("order_id", "product_id", F.col("product_price").alias("paid_price"), "catalog_price")


def revenue_restatements(landing: DataFrame) -> DataFrame:
    """How each load date changes the lines and revenue of each order day.

    Within a key the latest load date always wins, so a load that holds a
    line of the key puts its best one in place of the line before: it adds to
    the one's order day and takes from the other's.  A day's totals after a
    load are the sum of its changes so far; only one row per load and day
    takes part in that sum.
    """
    lines = complete_lines(landing).repartition(*KEY)
    best = lines.groupBy(*KEY, "load_date").agg(
        F.max(F.struct("order_quantity", "product_price", "customer_id", "order_date")).alias("w")
    )
    new = best.select(
        *KEY, "load_date",
        F.struct(
            utc_day_text(F.col("w.order_date")).alias("order_day"),
            (F.col("w.product_price") * F.col("w.order_quantity")).alias("revenue"),
        ).alias("new"),
    )
    old = F.lag("new").over(Window.partitionBy(*KEY).orderBy("load_date"))
    changes = F.array(
        F.struct(F.col("new.order_day").alias("order_day"), F.lit(1).alias("lines"), F.col("new.revenue").alias("revenue")),
        F.struct(F.col("old.order_day").alias("order_day"), F.lit(-1).alias("lines"), (-F.col("old.revenue")).alias("revenue")),
    )
    per_day = (
        new.withColumn("old", old)
        .select("load_date", F.inline(changes))
        .filter(F.col("order_day").isNotNull())
        .groupBy("load_date", "order_day")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    day = Window.partitionBy("order_day").orderBy("load_date")
    totals = per_day.select(
        "load_date", "order_day", F.sum("lines").over(day).cast("bigint").alias("n_lines"), F.sum("revenue").over(day).alias("total")
    ).withColumn("revenue", F.when(F.col("n_lines") > 0, F.col("total")).otherwise(0.0))
    return totals.select(
        "load_date", "order_day",
        F.coalesce(F.lag("n_lines").over(day), F.lit(0)).cast("bigint").alias("prev_lines"), "n_lines",
        F.coalesce(F.lag("revenue").over(day), F.lit(0.0)).alias("prev_revenue"), "revenue",
    )
