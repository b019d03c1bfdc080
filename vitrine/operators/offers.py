"""Campaign offers seen from the customer: whom to mail what, and what came of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import messages as M
from vitrine.functions.dates import MICROS_PER_HOUR, date_text, utc_day
from vitrine.operators import campaign as C


def best_offers(customers: DataFrame, catalog: DataFrame, impacts: DataFrame, day_value: int, rules: C.CampaignRules) -> DataFrame:
    """Each customer's strongest offer with a positive price at one demand level.

    Greatest impact first, then the higher catalog price, then the smaller
    product id.  A model scores ten products; all others have the default
    impact for everyone, so of those only the best one can be anybody's
    choice.  Customers therefore meet eleven products, however long the
    catalog is.  Returns the columns of ``customers`` with product_id,
    product_name and offer_price.
    """
    level, default = F.lit(day_value), F.lit(float(rules.default_impact))
    price = lambda catalog_price, impact: C.discounted_price(catalog_price, impact, rules.discount)
    scored = F.col("product_id").isin([f"{slot:02d}" for slot in range(M.MODEL_WIDTH)])
    others = catalog.filter(~scored & (price(F.col("product_price"), default) > 0))
    best_other = others.orderBy(F.desc("product_price"), "product_id").limit(1)
    shortlist = catalog.filter(scored).unionByName(best_other)
    products = shortlist.agg(F.array_sort(F.collect_list(F.struct("product_id", "product_price", "product_name")))).scalar()

    known = customers.join(C.impact_maps(impacts, []), "customer_id", "left").withColumn("_products", products)

    def offer(product, place):
        impact = F.coalesce(F.try_element_at("scores", product["product_id"]), default)
        return F.struct(
            impact.alias("impact"), product["product_price"].alias("catalog_price"), (-place).alias("place"),
            product["product_id"].alias("product_id"), product["product_name"].alias("product_name"),
            price(product["product_price"], impact).alias("offer_price"),
        )

    offers = F.filter(
        F.transform("_products", offer),
        lambda o: C.impact_passes(o["impact"], level, rules.min_score) & (o["offer_price"] > 0),
    )
    best = known.withColumn("_best", F.array_max(offers)).filter(F.col("_best").isNotNull())
    return best.select(*customers.columns, "_best.product_id", "_best.product_name", "_best.offer_price")


def repurchases_due(purchases: DataFrame, run_day: str, min_days: int) -> DataFrame:
    """Customer and product pairs whose next purchase is due by ``run_day``.

    purchases: customer_id, product_id, order_date.  Only distinct UTC days
    before ``run_day`` count; the next one is expected after the mean gap
    between them, rounded down.  A pair with a single day has no rhythm and
    is never due.
    """
    days = purchases.select("customer_id", "product_id", utc_day(F.col("order_date")).alias("day"))
    days = days.filter(F.col("day") < F.lit(run_day).cast("date")).distinct()
    pairs = days.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    gap = F.datediff("last_day", "first_day") / (F.col("n_days") - 1)
    rhythmic = pairs.filter(F.col("n_days") >= max(min_days, 2)).withColumn("mean_gap", gap)
    due = rhythmic.withColumn("due_day", F.date_add("last_day", F.floor("mean_gap").cast("int")))
    return due.filter(F.col("due_day") <= F.lit(run_day).cast("date")).select(
        "customer_id", "product_id", "n_days", date_text(F.col("last_day")).alias("last_day"), "mean_gap",
        date_text(F.col("due_day")).alias("due_day"),
    )


def credited_lines(
    current: DataFrame, ticks_in_force: DataFrame, shoppers: DataFrame, catalog: DataFrame, impacts: DataFrame,
    rules: C.CampaignRules, hours: int,
) -> DataFrame:
    """Order lines that followed a campaign offer within ``hours``, with the latest such offer.

    The search starts from the lines bought, so offers nobody took up are
    never built.  A tick is listed under each hour of the day in which an
    order can still follow it; lines meet the ticks of their own hour and of
    the demand levels that their customer passes.
    """
    hour = lambda ts: F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    levels = C.shopper_levels(shoppers, ticks_in_force, rules.threshold).select("customer_id", "day_value").distinct()
    bought = current.select(
        "order_id", "product_id", "customer_id", "order_date", F.col("product_price").alias("paid_price"), hour(F.col("order_date")).alias("hour")
    )
    bought = bought.join(levels, "customer_id").join(catalog.select("product_id", F.col("product_price").alias("catalog_price")), "product_id")
    reach = F.sequence(hour(F.col("tick_ts")), hour(F.col("tick_ts")) + F.lit(hours))
    ticks = ticks_in_force.select("tick_id", "tick_ts", "day_value", "window_start", F.explode(reach).alias("hour"))
    waited = F.unix_micros("order_date") - F.unix_micros("tick_ts")
    near = bought.join(ticks, ["day_value", "hour"]).filter((waited >= 0) & (waited < F.lit(hours * MICROS_PER_HOUR)))
    model = impacts.select("window_start", "customer_id", "product_id", "impact")
    scored = near.join(model, ["window_start", "customer_id", "product_id"], "left")
    impact = F.coalesce("impact", F.lit(float(rules.default_impact)))
    offers = scored.withColumn("impact", impact).filter(C.impact_passes(F.col("impact"), F.col("day_value"), rules.min_score))
    price = C.discounted_price(F.col("catalog_price"), F.col("impact"), rules.discount)
    latest = offers.groupBy("order_id", "product_id", "customer_id", "paid_price").agg(
        F.max(F.struct("tick_ts", "tick_id", price.alias("offer_price"))).alias("offer")
    )
    return latest.select("order_id", "product_id", "customer_id", "offer.tick_id", "offer.offer_price", "paid_price")


def sale_corrections(ticks: DataFrame, shoppers: DataFrame, catalog: DataFrame, impacts: DataFrame, rules: C.CampaignRules) -> DataFrame:
    """Sales to add, withdraw or reprice where ticks were scored with the wrong model.

    ticks: tick_id, day_value and the seq of the model used (old_seq) and of
    the right one (new_seq), null for none; impacts: seq, customer_id,
    product_id, impact.  Models are compared once per pair of them, and only
    impacts that differ go on to shoppers and ticks.
    """
    models = F.struct("old_seq", "new_seq").alias("models")
    pairs = ticks.select("old_seq", "new_seq").distinct()
    keys = ["models", "customer_id", "product_id"]

    def side(seq: str, name: str) -> DataFrame:
        renamed = impacts.select(F.col("seq").alias(seq), "customer_id", "product_id", F.col("impact").alias(name))
        return pairs.join(renamed, seq).select(models, "customer_id", "product_id", name)

    default = F.lit(float(rules.default_impact))
    both = side("old_seq", "old").join(side("new_seq", "new"), keys, "full")
    changed = both.select(*keys, F.coalesce("old", default).alias("old"), F.coalesce("new", default).alias("new")).filter("old <> new")
    levels = C.shopper_levels(shoppers, ticks, rules.threshold).select("customer_id", "day_value").distinct()
    scored = (
        changed.join(catalog.select("product_id", "product_price"), "product_id")
        .join(levels, "customer_id")
        .join(ticks.select("tick_id", "day_value", models), ["models", "day_value"])
    )

    def price(impact: str):
        passes = C.impact_passes(F.col(impact), F.col("day_value"), rules.min_score)
        return F.when(passes, C.discounted_price(F.col("product_price"), F.col(impact), rules.discount))

    sales = scored.select("tick_id", "customer_id", "product_id", price("old").alias("streamed_price"), price("new").alias("corrected_price"))
    kind = F.when(F.col("streamed_price").isNull(), "add").when(F.col("corrected_price").isNull(), "withdraw").otherwise("reprice")
    differing = sales.filter(~F.col("streamed_price").eqNullSafe(F.col("corrected_price")))
    return differing.select("tick_id", "customer_id", "product_id", kind.alias("kind"), "streamed_price", "corrected_price")
