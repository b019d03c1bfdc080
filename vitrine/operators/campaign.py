"""Campaign scoring: who buys what at each demand tick, and at what price.

For a tick with demand level ``day_value``, a shopper row with propensity
``seed`` and a catalog product:

    keep when   seed * day_value / 10 > threshold     (real division, strict)
          and   impact * day_value >= min_score       (inclusive)
    price     = catalog price * (1.0 - impact * discount)
    quantity  = uniform integer in 1..3 (a seeded hash of tick, customer, product)

``impact`` is the model's value for (customer, product), or the default when
the model has none; an explicit 0 stays 0.

Both gates open wider as the demand level rises, so each has a lowest level at
which it lets a row through.  The plan rests on these two numbers:

1. Every shopper row gets its lowest level once, and so does every offer, that
   is every (snapshot, customer, product) of the model, together with its price.
   Nothing is scored again per tick or per level.
2. A shopper row is listed under the levels from its lowest one up, and meets
   the ticks of those levels in an equi-join (``FanOut``).  A short tick table is
   broadcast; a longer one is split, as are the shoppers, so that no task gets
   all rows of a level.
3. Offers of the model join their customers.  Products that the model leaves out
   have the default impact for everybody; these are one list, from which each
   customer's own scored products are taken out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.draws import fast_uniform_int
from vitrine.operators.partitioning import parallelism, split_join, splits, spread

# Sizes of the splits in which shoppers meet ticks; they bound a task, not the job.
SHOPPERS_PER_PART = 1_000_000
TICKS_PER_BLOCK = 10_000

# Sizes in which published messages are parsed back.
MESSAGES_PER_TASK = 10_000_000
COPIES_PER_BLOCK = 10_000

EXACT_LEVELS = 2.0**52  # a gate that would open only beyond this level never opens


@dataclass(frozen=True)
class CampaignRules:
    """Scoring parameters.  The defaults are the campaign's own constants.

    ``threshold`` and ``min_score`` cannot be negative: the gates would then let
    rows through at low demand and stop them at high demand.
    """

    threshold: float = 100.0
    min_score: float = 0.1
    discount: float = 0.5
    default_impact: float = 0.01
    quantity_seed: int = 42

    def __post_init__(self) -> None:
        if self.threshold < 0 or self.min_score < 0:
            raise ValueError("threshold and min_score cannot be negative")


def propensity_passes(seed: Column, day_value: Column, threshold: float) -> Column:
    """The propensity gate: seed * day_value / 10 > threshold (real division, strict)."""
    return (seed.cast("double") * day_value.cast("double") / F.lit(10.0)) > F.lit(float(threshold))


def impact_passes(impact: Column, day_value: Column, min_score: float) -> Column:
    """The impact gate: impact * day_value >= min_score (inclusive)."""
    return (impact * day_value.cast("double")) >= F.lit(float(min_score))


def discounted_price(price: Column, impact: Column, discount: float) -> Column:
    """The sale price: base price * (1 - impact * discount), unrounded and unclamped."""
    return price * (F.lit(1.0) - impact * F.lit(float(discount)))


def sale_quantity(seed: int, tick_id: Column, customer_id: Column, product_id: Column) -> Column:
    """Units of a sale, uniform in 1..3, drawn per (tick, customer, product)."""
    return fast_uniform_int(1, 3, seed, "qty", tick_id, customer_id, product_id)


def _lowest_level(ratio: Column, passes: Callable[[Column], Column]) -> Column:
    """The lowest level from 1 up at which ``passes`` holds, null for none.

    ``ratio`` is where the gate opens in exact arithmetic; the gate itself
    decides between the whole numbers around it, so rounding cannot shift it.
    """
    near = F.greatest(F.ceil(ratio), F.lit(1).cast("bigint"))
    lowest = F.when((near > 1) & passes(near - 1), near - 1).when(passes(near), near).otherwise(near + 1)
    return F.when(ratio < EXACT_LEVELS, lowest)


def first_shopper_level(seed: Column, threshold: float) -> Column:
    """The lowest demand level at which a shopper row passes the propensity gate, null for none."""
    ratio = F.try_divide(F.lit(threshold * 10.0), seed.cast("double"))
    return F.when(seed > 0, _lowest_level(ratio, lambda level: propensity_passes(seed, level, threshold)))


def first_offer_level(impact: Column, min_score: float) -> Column:
    """The lowest demand level at which an impact passes its gate, null for none."""
    if min_score == 0:
        return F.when(impact >= 0, F.lit(1).cast("bigint"))
    ratio = F.try_divide(F.lit(float(min_score)), impact)
    return F.when(impact > 0, _lowest_level(ratio, lambda level: impact_passes(impact, level, min_score)))


def _reached(rows: DataFrame, first: Column, ticks: DataFrame) -> DataFrame:
    """The rows whose level ``first`` some tick reaches, with it as ``_first`` and the highest level as ``_top``."""
    top = ticks.agg(F.max("day_value")).scalar()
    return rows.withColumn("_first", first).withColumn("_top", top).filter("_first <= _top")


def under_levels(rows: DataFrame, first: Column, ticks: DataFrame) -> DataFrame:
    """Each row once per demand level from ``first`` to the highest of the ticks, as ``day_value``."""
    return _reached(rows, first, ticks).withColumn("day_value", F.explode(F.sequence("_first", "_top"))).drop("_first", "_top")


def shopper_levels(shoppers: DataFrame, ticks: DataFrame, threshold: float, opens: Column | None = None) -> DataFrame:
    """Each shopper row (customer_id, seed) once per demand level at which it passes the gate.

    Levels below ``opens`` are left out; where it is null, all are.
    """
    first = first_shopper_level(F.col("seed"), threshold)
    if opens is not None:
        first = F.when(first.isNotNull() & opens.isNotNull(), F.greatest(first, opens))
    expanded = under_levels(shoppers.select("customer_id", "seed"), first, ticks)
    # Each row fans out over the ticks of its level, so the rows are spread
    # over all cores before the fan-out.
    return spread(expanded, "customer_id", source=shoppers)


@dataclass(frozen=True)
class FanOut:
    """The join of customers' rows to ticks, split by the sizes of the two tables."""

    parts: int
    blocks: int

    @staticmethod
    def between(shoppers: DataFrame, ticks: DataFrame) -> FanOut:
        return FanOut(splits(shoppers, SHOPPERS_PER_PART), splits(ticks, TICKS_PER_BLOCK))

    def join(self, rows: DataFrame, ticks: DataFrame, on: list[str]) -> DataFrame:
        """Rows with a customer_id, each with every tick that agrees in ``on``.

        Ticks that make up one block go to all tasks, so no customer's row moves.
        """
        if self.blocks == 1:
            return rows.join(F.broadcast(ticks), on)
        return split_join(rows, "customer_id", self.parts, ticks, "tick_id", self.blocks, on)


def eligible_pairs(shoppers: DataFrame, ticks: DataFrame, threshold: float) -> DataFrame:
    """(tick, shopper row) pairs passing the propensity gate, with tick columns."""
    return FanOut.between(shoppers, ticks).join(shopper_levels(shoppers, ticks, threshold), ticks, ["day_value"])


def catalog_array(catalog: DataFrame) -> Column:
    """The catalog as a scalar array of (product_id, product_price) structs."""
    return catalog.agg(F.array_sort(F.collect_list(F.struct("product_id", "product_price")))).scalar()


def impact_maps(impacts: DataFrame, keys: list[str]) -> DataFrame:
    """One map product_id -> impact per (keys, customer_id); at most ten entries."""
    return impacts.groupBy(*keys, "customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "impact"))).alias("scores")
    )


def _offer(product_id: Column, catalog_price: Column, impact: Column, rules: CampaignRules) -> Column:
    """One scored product: its price and the lowest demand level at which it sells."""
    return F.struct(
        product_id.alias("product_id"),
        discounted_price(catalog_price, impact, rules.discount).alias("product_price"),
        catalog_price.alias("catalog_price"),
        impact.alias("impact"),
        first_offer_level(impact, rules.min_score).alias("first_level"),
    )


def model_offers(impacts: DataFrame, catalog: DataFrame, keys: list[str], rules: CampaignRules) -> DataFrame:
    """The model's own offers per (keys, customer): ``offers`` that can sell, and all ``scored`` product ids.

    Each impact is scored here, once.  A customer has at most ten.
    """
    products = catalog.select("product_id", F.col("product_price").alias("catalog_price"))
    offer = _offer(F.col("product_id"), F.col("catalog_price"), F.col("impact"), rules)
    priced = impacts.join(products, "product_id").select(*keys, "customer_id", offer.alias("o"))
    return priced.groupBy(*keys, "customer_id").agg(
        F.collect_list(F.when(F.col("o.first_level").isNotNull(), F.col("o"))).alias("offers"),
        F.collect_set("o.product_id").alias("scored"),
    )


def default_offers(catalog: DataFrame, rules: CampaignRules) -> Column:
    """The whole catalog at the default impact, as a scalar array of offers."""
    offer = _offer(F.col("product_id"), F.col("product_price"), F.lit(float(rules.default_impact)), rules)
    return catalog.agg(F.array_sort(F.collect_list(offer))).scalar()


def unscored(products: Column) -> Column:
    """The default offers without the products in the column ``scored``, which is null for a customer outside the model."""
    return F.when(F.col("scored").isNull(), products).otherwise(F.filter(products, lambda o: ~F.array_contains("scored", o["product_id"])))


def offers_at(level: Column, products: Column) -> Column:
    """What a customer is offered at a demand level, from the columns of ``model_offers`` and the default offers.

    Both columns are null for a customer outside the model.  Each offer carries
    its price and first level already; here they are only compared.
    """
    none = F.slice(products, 1, 0)
    own = F.coalesce(F.filter("offers", lambda o: o["first_level"] <= level), none)
    # The default impact opens its gate at one level for all products.
    return F.concat(own, F.when(F.get(products, 0)["first_level"] <= level, unscored(products)).otherwise(none))


def _sales(sold: DataFrame, rules: CampaignRules) -> DataFrame:
    """The sale rows of offers sold, with their drawn quantity."""
    quantity = sale_quantity(rules.quantity_seed, F.col("tick_id"), F.col("customer_id"), F.col("product_id"))
    return sold.select("tick_id", "customer_id", "product_id", "product_price", quantity.alias("order_quantity"), "catalog_price", "impact")


_SOLD = ["product_id", "product_price", "catalog_price", "impact"]


def _each_offer(pairs: DataFrame) -> DataFrame:
    # The outer form keeps the optimizer from building the offers once more in a filter below.
    sold = pairs.select("tick_id", "customer_id", F.explode_outer("offered").alias("o")).filter("o is not null")
    return sold.select("tick_id", "customer_id", *[f"o.{c}" for c in _SOLD])


SALE_COLUMNS = ["tick_id", "customer_id", "product_id", "product_price", "order_quantity"]


def fixed_model_sales(
    ticks: DataFrame,
    shoppers: DataFrame,
    catalog: DataFrame,
    impacts: DataFrame,
    rules: CampaignRules,
) -> DataFrame:
    """Score every tick against one model given as a long impacts table."""
    ticks = ticks.select("tick_id", "day_value")
    rows = shopper_levels(shoppers, ticks, rules.threshold).drop("seed")
    known = rows.join(model_offers(impacts, catalog, [], rules), "customer_id", "left").withColumn("_products", default_offers(catalog, rules))
    offered = known.withColumn("offered", offers_at(F.col("day_value"), F.col("_products"))).drop("offers", "scored", "_products")
    return _sales(_each_offer(FanOut.between(shoppers, ticks).join(offered, ticks, ["day_value"])), rules)


def as_of_sales(
    ticks_in_force: DataFrame,
    shoppers: DataFrame,
    catalog: DataFrame,
    snap_impacts: DataFrame,
    rules: CampaignRules,
) -> DataFrame:
    """Score every tick against the snapshot in force at it.

    ``ticks_in_force`` has tick_id, day_value and window_start of the
    snapshot in force (null before the first snapshot).

    A snapshot scores few of the customers.  Its offers therefore start from
    the impacts, and only ticks at which the default impact sells meet every
    shopper who passes.
    """
    ticks = ticks_in_force.select("tick_id", "day_value", "window_start")
    fan_out = FanOut.between(shoppers, ticks)
    buyers = _reached(shoppers.select("customer_id", "seed"), first_shopper_level(F.col("seed"), rules.threshold), ticks)
    model = snap_impacts.select("window_start", "customer_id", "product_id", "impact")

    products = catalog.select("product_id", F.col("product_price").alias("catalog_price"))
    offer = _offer(F.col("product_id"), F.col("catalog_price"), F.col("impact"), rules)
    own = model.join(buyers.select("customer_id", "_first"), "customer_id").join(products, "product_id")
    own = own.select("window_start", "customer_id", "_first", offer.alias("o")).select("window_start", "customer_id", "_first", "o.*")
    own = own.filter("first_level is not null").withColumn("_first", F.greatest("_first", "first_level"))
    sold = fan_out.join(own, ticks, ["window_start"]).filter("day_value >= _first")

    scored = model.join(buyers, "customer_id", "left_semi").groupBy("window_start", "customer_id").agg(F.collect_set("product_id").alias("scored"))
    opens = first_offer_level(F.lit(float(rules.default_impact)), rules.min_score)
    rows = shopper_levels(shoppers, ticks, rules.threshold, opens).drop("seed")
    # Every pair becomes a sale of nearly each product, so the pairs are dealt out by number, not by bytes.
    pairs = fan_out.join(rows, ticks, ["day_value"]).repartition(parallelism(shoppers), "window_start", "customer_id")
    known = pairs.join(scored, ["window_start", "customer_id"], "left").withColumn("_products", default_offers(catalog, rules))
    rest = known.withColumn("offered", unscored(F.col("_products")))
    return _sales(sold.select("tick_id", "customer_id", *_SOLD).unionByName(_each_offer(rest)), rules)


def impact_lookup(shoppers: DataFrame, catalog: DataFrame, impacts: DataFrame, rules: CampaignRules) -> DataFrame:
    """Every distinct shopper id x catalog product with the impact used for scoring."""
    customers = shoppers.select("customer_id").distinct()
    joined = customers.join(impact_maps(impacts, []), "customer_id", "left")
    expanded = joined.select(
        "customer_id", "scores", F.explode(catalog_array(catalog)).alias("product")
    )
    found = F.try_element_at("scores", F.col("product.product_id"))
    return expanded.select(
        "customer_id",
        F.col("product.product_id").alias("product_id"),
        F.coalesce(found, F.lit(float(rules.default_impact))).alias("impact"),
        found.isNull().alias("is_default"),
    )


def encode_sale_messages(sales: DataFrame) -> DataFrame:
    """Each sale as one UTF-8 JSON object in a binary ``value`` column.

    Spark keeps text as UTF-8, so its bytes are taken as they are.
    """
    body = F.to_json(F.struct("customer_id", "product_id", "product_price", "order_quantity"))
    return sales.select(body.cast("binary").alias("value"))


SALE_MESSAGE_SCHEMA = (
    "customer_id string, product_id string, product_price double, order_quantity bigint"
)


def decode_sale_messages(messages: DataFrame, *carried: str) -> DataFrame:
    """Parse sale messages back to their four fields, behind the columns ``carried``."""
    parsed = F.from_json(F.col("value").cast("string"), SALE_MESSAGE_SCHEMA)
    return messages.select(*carried, parsed.alias("sale")).select(*carried, "sale.*")


def decode_repeated_messages(messages: DataFrame) -> DataFrame:
    """Parse sale messages back, one row per message, but each text only once.

    A message does not name its tick.  At the default impact a customer's sale
    of a product therefore reads the same at every tick, up to its quantity, and
    so do sales from a model as long as it is in force.  Texts are counted
    before they are parsed, and their copies dealt out in blocks, so that no
    task gets all copies of a text.
    """
    counted = messages.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    starts = F.sequence(F.lit(1).cast("bigint"), "n", F.lit(COPIES_PER_BLOCK).cast("bigint"))
    tasks = max(parallelism(messages), splits(messages, MESSAGES_PER_TASK))
    blocks = counted.select("value", "n", F.explode(starts).alias("first")).repartition(tasks, "value", "first")
    copies = F.sequence("first", F.least("n", F.col("first") + (COPIES_PER_BLOCK - 1)))
    sales = decode_sale_messages(blocks.withColumn("copies", copies), "copies")
    return sales.withColumn("copy", F.explode("copies")).drop("copies", "copy")
