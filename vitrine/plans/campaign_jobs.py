"""Campaign scoring jobs and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import campaign as C
from vitrine.operators import model as model_ops
from vitrine.operators import orders as order_ops
from vitrine.operators.partitioning import file_per_task
from vitrine.plans.model_jobs import _MESSAGES_CTE, written_snapshots
from vitrine.plans.order_jobs import RFM_AS_OF_MICROS, RFM_SEGMENTS_SQL
from vitrine.session import run_path
from vitrine.sources import tables

DEFAULT_RULES = C.CampaignRules()
SWEEP_THRESHOLDS = (0, 25, 50, 75, 100, 125, 150, 200)
MAX_BUDGET_THRESHOLD = 10_000


def _inputs(spark: SparkSession, data_dir: str):
    return (
        tables.demand_ticks(spark, data_dir),
        tables.shoppers(spark, data_dir),
        tables.product_catalog(spark, data_dir),
        tables.model_messages(spark, data_dir),
    )


def _latest_impacts(messages: DataFrame) -> DataFrame:
    return model_ops.latest_snapshot_impacts(messages)


def eligible_customers(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """(tick, shopper row) pairs whose propensity passes at the tick's demand level."""
    ticks = tables.demand_ticks(spark, data_dir).select("tick_id", "day_value")
    pairs = C.eligible_pairs(tables.shoppers(spark, data_dir), ticks, threshold)
    return pairs.select("tick_id", "day_value", "customer_id", "seed")


def impact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper x catalog product with the impact of the latest model."""
    _, shoppers, catalog, messages = _inputs(spark, data_dir)
    return C.impact_lookup(shoppers, catalog, _latest_impacts(messages), DEFAULT_RULES)


def fixed_model_sales(spark: SparkSession, data_dir: str, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """All sales against one fixed model, the latest snapshot (report columns kept)."""
    ticks, shoppers, catalog, messages = _inputs(spark, data_dir)
    return C.fixed_model_sales(ticks, shoppers, catalog, _latest_impacts(messages), rules)


def campaign_sales(spark: SparkSession, data_dir: str, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Score every tick, shopper and product against the latest snapshot."""
    return fixed_model_sales(spark, data_dir, rules).select(*C.SALE_COLUMNS)


def as_of_sales(spark: SparkSession, data_dir: str, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """All sales, each tick scored with the snapshot in force at it (report columns kept)."""
    ticks, shoppers, catalog, messages = _inputs(spark, data_dir)
    snaps = written_snapshots(spark, messages)
    return _score_as_of(ticks, snaps, shoppers, catalog, rules)


def _score_as_of(ticks, snaps, shoppers, catalog, rules):
    in_force = model_ops.model_as_of(
        ticks.select("tick_id", "tick_ts", "day_value"), model_ops.snapshot_validity(snaps)
    )
    # Only the snapshots some tick uses are decoded.
    used = snaps.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    return C.as_of_sales(in_force, shoppers, catalog, model_ops.snapshot_impacts(used, scan=snaps), rules)


def campaign_sales_asof(spark: SparkSession, data_dir: str, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Build snapshots, score every tick as of its snapshot, write the sales table
    and publish each sale as a JSON message; return the sales table."""
    ticks, shoppers, catalog, messages = _inputs(spark, data_dir)
    base = run_path(spark, "campaign_sales_asof")
    snaps = model_ops.snapshots(messages, with_payload=True)
    snaps.write.parquet(f"{base}/snapshots")
    snaps = spark.read.parquet(f"{base}/snapshots")
    sales = _score_as_of(ticks, snaps, shoppers, catalog, rules)
    sales.select(*C.SALE_COLUMNS).write.parquet(f"{base}/sales")
    C.encode_sale_messages(file_per_task(spark, f"{base}/sales")).write.parquet(f"{base}/messages")
    return spark.read.parquet(f"{base}/sales")


def encode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign sales encoded as UTF-8 JSON messages, parsed back."""
    return C.decode_sale_messages(C.encode_sale_messages(campaign_sales(spark, data_dir)))


def sales_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand tick: sales, customers, price total and mean discount rate."""
    sales = as_of_sales(spark, data_dir)
    per_tick = sales.groupBy("tick_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("product_price").alias("sum_price"),
        F.avg(F.lit(1.0) - F.col("product_price") / F.col("catalog_price")).alias("avg_discount_rate"),
    )
    ticks = tables.demand_ticks(spark, data_dir).select("tick_id", "tick_ts", "day_value")
    out = ticks.join(per_tick, "tick_id", "left")
    return out.select(
        "tick_id", "tick_ts", "day_value",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("sum_price", F.lit(0.0)).alias("sum_price"),
        "avg_discount_rate",
    )


def discount_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: unit discount given away by the as-of campaign, and sales below zero."""
    sales = as_of_sales(spark, data_dir)
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.sum(F.col("catalog_price") - F.col("product_price")).alias("sum_discount"),
        F.max(F.lit(1.0) - F.col("product_price") / F.col("catalog_price")).alias("max_discount_rate"),
        F.count(F.when(F.col("product_price") < 0, 1)).cast("bigint").alias("n_negative_price"),
    )


def campaign_reach_by_day_value(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Shopper rows and customers passing the propensity gate at each level 1..10."""
    levels = F.array(*[F.lit(d).cast("bigint") for d in range(1, 11)])
    shoppers = tables.shoppers(spark, data_dir).filter(F.col("seed").isNotNull())
    passing = shoppers.select(
        "customer_id",
        F.explode(F.filter(levels, lambda d: C.propensity_passes(F.col("seed"), d, threshold))).alias("day_value"),
    )
    counts = passing.groupBy("day_value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers")
    )
    all_levels = spark.range(1, 11).select(F.col("id").alias("day_value"))
    out = all_levels.join(counts, "day_value", "left")
    return out.select(
        "day_value",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
    )


def _sales_weights(spark: SparkSession, data_dir: str, rules: C.CampaignRules) -> DataFrame:
    """Per (shopper row, demand level): the gate value seed*level/10 and what
    the row contributes to the fixed-model campaign if it passes.

    Sales are never materialised: each row carries the number of ticks at its
    level times its passing offers, and the offers' price total.  Shoppers
    meet their offers before they are listed under levels.
    """
    ticks, shoppers, catalog, messages = _inputs(spark, data_dir)
    per_level = ticks.groupBy("day_value").agg(F.count(F.lit(1)).alias("n_ticks"))
    offers = C.model_offers(_latest_impacts(messages), catalog, [], rules)
    rows = shoppers.filter("seed > 0").join(offers, "customer_id", "left").withColumn("_products", C.default_offers(catalog, rules))
    # The default offers may open below a shopper's own ones, so both decide where the list of levels starts.
    first_sale = F.array_min(F.transform(F.concat(F.coalesce("offers", F.slice("_products", 1, 0)), "_products"), lambda o: o["first_level"]))
    listed = C.under_levels(rows, first_sale, ticks).join(per_level, "day_value")
    passing = C.offers_at(F.col("day_value"), F.col("_products"))
    listed = listed.select("customer_id", "seed", "day_value", "n_ticks", F.transform(passing, lambda o: o["product_price"]).alias("prices"))
    return listed.select(
        "customer_id",
        (F.col("seed").cast("double") * F.col("day_value").cast("double") / F.lit(10.0)).alias("gate"),
        (F.col("n_ticks") * F.size("prices")).alias("n_sales"),
        (F.col("n_ticks") * F.aggregate("prices", F.lit(0.0), lambda acc, x: acc + x)).alias("sum_price"),
    ).filter("n_sales > 0")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Sales, customers and price totals of the fixed-model campaign per threshold."""
    weights = _sales_weights(spark, data_dir, DEFAULT_RULES)
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    passing = weights.select(
        "customer_id", "n_sales", "sum_price",
        F.explode(F.filter(grid, lambda t: F.col("gate") > t)).alias("threshold"),
    )
    counts = passing.groupBy("threshold").agg(
        F.sum("n_sales").alias("n_sales"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("sum_price").alias("sum_price"),
    )
    all_t = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    out = all_t.join(counts, "threshold", "left")
    return out.select(
        F.col("threshold").cast("bigint").alias("threshold"),
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("sum_price", F.lit(0.0)).alias("sum_price"),
    )


def threshold_for_sales_budget(spark: SparkSession, data_dir: str, budget: int | None = None) -> DataFrame:
    """The smallest integer threshold in 0..10000 keeping fixed-model sales within budget.

    A row with gate value g passes every integer threshold t < g, that is
    t <= ceil(g) - 1.  Summing rows by that bound and taking suffix sums
    gives n_sales(t) for all t over a table no larger than the threshold
    range, so no campaign is ever materialised per candidate.  A budget that
    no threshold of the range meets is an error.
    """
    weights = _sales_weights(spark, data_dir, DEFAULT_RULES)
    bound = F.least(F.ceil("gate") - F.lit(1), F.lit(MAX_BUDGET_THRESHOLD))
    by_bound = weights.select(bound.alias("k"), "n_sales").filter(F.col("k") >= 0).groupBy("k").agg(
        F.sum("n_sales").alias("w")
    )
    # At most MAX_BUDGET_THRESHOLD + 1 rows: the global window is bounded by the parameter range.
    suffix = by_bound.withColumn(
        "n_at_least", F.sum("w").over(Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0))
    )
    limit = (
        F.lit(budget) if budget is not None
        else tables.shoppers(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    )
    over = suffix.filter(F.col("n_at_least") > limit).agg(F.max("k")).scalar()
    chosen = F.coalesce(over + F.lit(1), F.lit(0))
    n_at = by_bound.filter(F.col("k") >= chosen).agg(F.coalesce(F.sum("w"), F.lit(0))).scalar()
    missed = F.raise_error(F.lit(f"no threshold up to {MAX_BUDGET_THRESHOLD} keeps sales within the budget"))
    chosen = F.when(chosen > MAX_BUDGET_THRESHOLD, missed).otherwise(chosen)
    return spark.range(1).select(
        chosen.cast("bigint").alias("threshold"), n_at.cast("bigint").alias("n_sales")
    )


def campaign_price_vs_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog product: mean as-of campaign price vs mean unit price paid."""
    campaign = as_of_sales(spark, data_dir).groupBy("product_id").agg(
        F.avg("product_price").alias("campaign_avg_price")
    )
    current = order_ops.current_order_lines(tables.order_landing(spark, data_dir))
    paid = current.groupBy("product_id").agg(F.avg("product_price").alias("paid_avg_price"))
    catalog = tables.product_catalog(spark, data_dir).select(
        "product_id", F.col("product_price").alias("catalog_price")
    )
    out = catalog.join(campaign, "product_id", "left").join(paid, "product_id", "left")
    return out.select(
        "product_id", "catalog_price", "campaign_avg_price", "paid_avg_price",
        (F.col("campaign_avg_price") / F.col("paid_avg_price")).alias("price_ratio"),
    )


def model_staleness_report(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Per demand tick: the model snapshot in force, its age, and its coverage.

    staleness_seconds is tick_ts minus the snapshot's window_end (null before
    the first snapshot); n_model_customers counts the customers with impacts
    in that model; n_eligible_rows counts shopper rows passing the propensity
    gate at the tick's level, and n_eligible_in_model those whose customer is
    in the model.  The rest are scored with the default impact.

    Coverage is counted per (snapshot, level) before meeting the ticks, so
    the work grows with models and shoppers, not with their product by ticks.
    """
    ticks, shoppers, _, messages = _inputs(spark, data_dir)
    snaps = written_snapshots(spark, messages)
    in_force = model_ops.model_as_of(
        ticks.select("tick_id", "tick_ts", "day_value"), model_ops.snapshot_validity(snaps)
    )
    used = snaps.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    members = model_ops.snapshot_impacts(used, scan=snaps).select("window_start", "customer_id").distinct()
    sizes = members.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_model_customers"))
    levels = C.shopper_levels(shoppers, ticks, threshold)
    per_level = levels.groupBy("day_value").agg(F.count(F.lit(1)).alias("n_eligible_rows"))
    covered = levels.join(members, "customer_id").groupBy("window_start", "day_value").agg(
        F.count(F.lit(1)).alias("n_eligible_in_model")
    )
    out = (
        in_force.join(sizes, "window_start", "left")
        .join(per_level, "day_value", "left")
        .join(covered, ["window_start", "day_value"], "left")
    )
    window_end = F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    return out.select(
        "tick_id", "tick_ts", "window_start",
        ((F.unix_micros("tick_ts") - F.unix_micros(window_end)) / F.lit(1_000_000)).cast("bigint").alias("staleness_seconds"),
        F.coalesce("n_model_customers", F.lit(0)).cast("bigint").alias("n_model_customers"),
        F.coalesce("n_eligible_rows", F.lit(0)).cast("bigint").alias("n_eligible_rows"),
        F.coalesce("n_eligible_in_model", F.lit(0)).cast("bigint").alias("n_eligible_in_model"),
    )


def campaign_margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer value tier: what the as-of campaign sells and gives away.

    The tier is the customer's monetary quintile (m_score 1..5) from the RFM
    scores of current order lines, 0 for shoppers without orders.  Per tier:
    n_sales, n_customers, sum_price (unit prices) and sum_discount (catalog
    minus sale price, per unit), so a team can see whether the discount goes
    to high- or low-value customers.
    """
    sales = as_of_sales(spark, data_dir)
    current = order_ops.current_order_lines(tables.order_landing(spark, data_dir))
    tiers = order_ops.rfm_segments(current, RFM_AS_OF_MICROS).select("customer_id", "m_score")
    tagged = sales.join(tiers, "customer_id", "left").withColumn("m_score", F.coalesce("m_score", F.lit(0)))
    return tagged.groupBy(F.col("m_score").cast("bigint").alias("m_score")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"),
        F.sum("product_price").alias("sum_price"),
        F.sum(F.col("catalog_price") - F.col("product_price")).alias("sum_discount"),
    )


# Reference SQL (DuckDB) stating what the jobs above return.  It reuses the
# message-decoding CTEs of the model jobs and scores by brute force.  Sale
# quantities are draws of Spark's xxhash64, which DuckDB lacks, so the SQL
# for sale rows states every column but the quantity ("..._PRICED_SQL").

_CAMPAIGN_CTE = _MESSAGES_CTE + r"""
, latest_model AS (
    SELECT i.customer_id, i.product_id, i.impact
    FROM impacts i JOIN (SELECT seq FROM snaps ORDER BY window_start DESC LIMIT 1) USING (seq)
),
tick_snap AS (
    SELECT t.tick_id, t.tick_ts, t.day_value, s.window_start
    FROM demand_ticks t ASOF LEFT JOIN snaps s ON t.tick_ts >= s.window_end
),
eligible AS (
    SELECT t.tick_id, t.day_value, t.window_start, s.customer_id, s.seed
    FROM tick_snap t JOIN shoppers s
      ON s.seed IS NOT NULL AND (s.seed::DOUBLE * t.day_value::DOUBLE / 10e0) > 100e0
),
fixed_scored AS (
    SELECT e.tick_id, e.customer_id, p.product_id, p.product_price AS catalog_price, e.day_value,
           coalesce(m.impact, 1e-2) AS impact
    FROM eligible e CROSS JOIN product_catalog p
    LEFT JOIN latest_model m ON m.customer_id = e.customer_id AND m.product_id = p.product_id
),
asof_scored AS (
    SELECT e.tick_id, e.customer_id, p.product_id, p.product_price AS catalog_price, e.day_value,
           coalesce(m.impact, 1e-2) AS impact
    FROM eligible e CROSS JOIN product_catalog p
    LEFT JOIN snap_impacts m ON m.window_start = e.window_start
         AND m.customer_id = e.customer_id AND m.product_id = p.product_id
),
fixed_sales AS (
    SELECT tick_id, customer_id, product_id, catalog_price * (1e0 - impact * 5e-1) AS product_price, catalog_price
    FROM fixed_scored WHERE impact * day_value >= 1e-1
),
asof_sales AS (
    SELECT tick_id, customer_id, product_id, catalog_price * (1e0 - impact * 5e-1) AS product_price, catalog_price
    FROM asof_scored WHERE impact * day_value >= 1e-1
)
"""

ELIGIBLE_CUSTOMERS_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT tick_id, day_value, customer_id, seed FROM eligible
"""

IMPACT_LOOKUP_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT c.customer_id, p.product_id, coalesce(m.impact, 1e-2) AS impact, m.impact IS NULL AS is_default
FROM (SELECT DISTINCT customer_id FROM shoppers) c CROSS JOIN product_catalog p
LEFT JOIN latest_model m ON m.customer_id = c.customer_id AND m.product_id = p.product_id
"""

CAMPAIGN_SALES_PRICED_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT tick_id, customer_id, product_id, product_price FROM fixed_sales
"""

CAMPAIGN_SALES_ASOF_PRICED_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT tick_id, customer_id, product_id, product_price FROM asof_sales
"""

ENCODE_SALES_PRICED_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT customer_id, product_id, product_price FROM fixed_sales
"""

SALES_BY_TICK_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT t.tick_id, t.tick_ts, t.day_value,
       count(s.tick_id)::BIGINT AS n_sales,
       count(DISTINCT s.customer_id)::BIGINT AS n_customers,
       coalesce(sum(s.product_price), 0e0) AS sum_price,
       avg(1e0 - s.product_price / s.catalog_price) AS avg_discount_rate
FROM demand_ticks t LEFT JOIN asof_sales s USING (tick_id)
GROUP BY t.tick_id, t.tick_ts, t.day_value
"""

DISCOUNT_COST_BY_PRODUCT_SQL = "WITH" + _CAMPAIGN_CTE + """
SELECT product_id, count(*)::BIGINT AS n_sales,
       sum(catalog_price - product_price) AS sum_discount,
       max(1e0 - product_price / catalog_price) AS max_discount_rate,
       count(*) FILTER (WHERE product_price < 0)::BIGINT AS n_negative_price
FROM asof_sales GROUP BY product_id
"""

CAMPAIGN_REACH_BY_DAY_VALUE_SQL = """
SELECT d.day_value::BIGINT AS day_value,
       count(s.customer_id)::BIGINT AS n_rows,
       count(DISTINCT s.customer_id)::BIGINT AS n_customers
FROM range(1, 11) d(day_value)
LEFT JOIN shoppers s ON s.seed IS NOT NULL AND (s.seed::DOUBLE * d.day_value::DOUBLE / 10e0) > 100e0
GROUP BY d.day_value
"""

# Per (shopper row, level): the gate value and the sales the row would give.
_CONTRIBUTIONS_CTE = _CAMPAIGN_CTE + r"""
, levels AS (SELECT day_value, count(*) AS n_ticks FROM demand_ticks GROUP BY day_value),
per_row AS (
    SELECT s.customer_id, s.seed::DOUBLE * l.day_value::DOUBLE / 10e0 AS gate, l.n_ticks,
           count(*) FILTER (WHERE coalesce(m.impact, 1e-2) * l.day_value >= 1e-1) AS n_products,
           coalesce(sum(p.product_price * (1e0 - coalesce(m.impact, 1e-2) * 5e-1))
               FILTER (WHERE coalesce(m.impact, 1e-2) * l.day_value >= 1e-1), 0e0) AS price_total
    FROM (SELECT *, row_number() OVER () AS rid FROM shoppers WHERE seed IS NOT NULL) s
    CROSS JOIN levels l CROSS JOIN product_catalog p
    LEFT JOIN latest_model m ON m.customer_id = s.customer_id AND m.product_id = p.product_id
    GROUP BY s.rid, s.customer_id, s.seed, l.day_value, l.n_ticks
)
"""

THRESHOLD_SWEEP_SQL = "WITH" + _CONTRIBUTIONS_CTE + """
SELECT t.threshold::BIGINT AS threshold,
       coalesce(sum(r.n_ticks * r.n_products), 0)::BIGINT AS n_sales,
       count(DISTINCT r.customer_id) FILTER (WHERE r.n_products > 0)::BIGINT AS n_customers,
       coalesce(sum(r.n_ticks * r.price_total), 0e0) AS sum_price
FROM (VALUES (0), (25), (50), (75), (100), (125), (150), (200)) t(threshold)
LEFT JOIN per_row r ON r.gate > t.threshold
GROUP BY t.threshold
"""

THRESHOLD_FOR_SALES_BUDGET_SQL = "WITH" + _CONTRIBUTIONS_CTE + """
, candidates AS (
    SELECT DISTINCT least(greatest(ceil(gate)::BIGINT, 0), 10000) AS t FROM per_row
    UNION SELECT 0
),
counted AS (
    SELECT c.t, coalesce(sum(r.n_ticks * r.n_products), 0)::BIGINT AS n_sales
    FROM candidates c LEFT JOIN per_row r ON r.gate > c.t
    GROUP BY c.t
)
SELECT t AS threshold, n_sales FROM counted
WHERE n_sales <= (SELECT count(*) FROM shoppers)
ORDER BY t LIMIT 1
"""

CAMPAIGN_PRICE_VS_ORDERS_SQL = "WITH" + _CAMPAIGN_CTE + """
, cur AS (
    SELECT * FROM order_landing
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY dt_refe_crga DESC, order_quantity DESC, product_price DESC, customer_id DESC, order_date DESC) = 1
),
camp AS (SELECT product_id, avg(product_price) AS a FROM asof_sales GROUP BY product_id),
paid AS (SELECT product_id, avg(product_price) AS a FROM cur GROUP BY product_id)
SELECT p.product_id, p.product_price AS catalog_price, c.a AS campaign_avg_price, d.a AS paid_avg_price,
       c.a / d.a AS price_ratio
FROM product_catalog p LEFT JOIN camp c USING (product_id) LEFT JOIN paid d USING (product_id)
"""

MODEL_STALENESS_REPORT_SQL = "WITH" + _CAMPAIGN_CTE + """
, members AS (SELECT DISTINCT window_start, customer_id FROM snap_impacts),
sizes AS (SELECT window_start, count(*) AS n FROM members GROUP BY window_start),
passing AS (
    SELECT s.customer_id, l.day_value
    FROM shoppers s, (SELECT DISTINCT day_value FROM demand_ticks) l
    WHERE s.seed IS NOT NULL AND (s.seed::DOUBLE * l.day_value::DOUBLE / 10e0) > 100e0
),
per_level AS (SELECT day_value, count(*) AS n FROM passing GROUP BY day_value),
covered AS (
    SELECT m.window_start, p.day_value, count(*) AS n
    FROM passing p JOIN members m USING (customer_id) GROUP BY 1, 2
)
SELECT t.tick_id, t.tick_ts, t.window_start,
       (epoch_us(t.tick_ts) - epoch_us(t.window_start + INTERVAL 60 SECOND)) // 1000000 AS staleness_seconds,
       coalesce(z.n, 0)::BIGINT AS n_model_customers,
       coalesce(p.n, 0)::BIGINT AS n_eligible_rows,
       coalesce(c.n, 0)::BIGINT AS n_eligible_in_model
FROM tick_snap t
LEFT JOIN sizes z ON z.window_start = t.window_start
LEFT JOIN per_level p ON p.day_value = t.day_value
LEFT JOIN covered c ON c.window_start = t.window_start AND c.day_value = t.day_value
"""

CAMPAIGN_MARGIN_BY_SEGMENT_SQL = "WITH" + _CAMPAIGN_CTE + """
, rfm AS (""" + RFM_SEGMENTS_SQL.replace("WITH", "WITH", 1) + """)
SELECT coalesce(r.m_score, 0)::BIGINT AS m_score, count(*)::BIGINT AS n_sales,
       count(DISTINCT s.customer_id)::BIGINT AS n_customers,
       sum(s.product_price) AS sum_price, sum(s.catalog_price - s.product_price) AS sum_discount
FROM asof_sales s LEFT JOIN rfm r USING (customer_id)
GROUP BY 1
"""
