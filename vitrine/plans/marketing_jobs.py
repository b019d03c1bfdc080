"""Jobs that turn the campaign into mailings, and judge and correct it afterwards."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import campaign as C
from vitrine.operators import customers as CU
from vitrine.operators import model as model_ops
from vitrine.operators import offers as O
from vitrine.operators.orders import current_order_lines
from vitrine.operators.partitioning import by_key
from vitrine.plans.campaign_jobs import _CAMPAIGN_CTE, DEFAULT_RULES
from vitrine.plans.customer_jobs import CONTACTABLE_CUSTOMERS_SQL, LATEST_SHOPPER_RECORD_SQL
from vitrine.plans.model_jobs import late_accepted, written_snapshots
from vitrine.plans.order_jobs import ORDER_UPSERT_SQL
from vitrine.session import run_path
from vitrine.sources import tables

SCENARIOS = {
    "reference": C.CampaignRules(),
    "half_discount": C.CampaignRules(discount=0.25),
    "high_score": C.CampaignRules(min_score=0.2),
    "model_only": C.CampaignRules(default_impact=0.0),
}


def best_offer_mailing(spark: SparkSession, data_dir: str, day_value: int = 10, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """For each contactable customer in the campaign, the strongest current offer and its price."""
    current = CU.latest_shopper_record(tables.shoppers(spark, data_dir))
    invited = current.filter(C.propensity_passes(F.col("seed"), F.lit(day_value), rules.threshold))
    customers = CU.contactable_customers(invited).select("customer_id", "email")
    impacts = model_ops.latest_snapshot_impacts(tables.model_messages(spark, data_dir))
    return O.best_offers(customers, tables.product_catalog(spark, data_dir), impacts, day_value, rules)


def repurchase_reminders(spark: SparkSession, data_dir: str, run_day: str = "2025-05-15", min_days: int = 3) -> DataFrame:
    """Contactable customers who are due to buy a product again by their own past rhythm."""
    landing, past = tables.order_landing(spark, data_dir), tables.past_orders(spark, data_dir)
    columns = ["customer_id", "product_id", "order_date", "order_quantity"]
    purchases = past.select(columns).unionByName(current_order_lines(landing).select(columns)).filter("order_quantity > 0")
    purchases = by_key(purchases.drop("order_quantity"), "customer_id", "product_id", sources=[landing, past])
    contacts = CU.contactable_customers(CU.latest_shopper_record(tables.shoppers(spark, data_dir)))
    due = O.repurchases_due(purchases, run_day, min_days).join(contacts, "customer_id")
    return due.select("customer_id", "email", "product_id", "n_days", "last_day", "mean_gap", "due_day")


def _in_force(ticks: DataFrame, snaps: DataFrame) -> DataFrame:
    return model_ops.model_as_of(ticks.select("tick_id", "tick_ts", "day_value"), model_ops.snapshot_validity(snaps))


def campaign_attribution(spark: SparkSession, data_dir: str, hours: int = 24, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """Current order lines credited to the customer's latest offer for the product in the hours before."""
    snaps = written_snapshots(spark, tables.model_messages(spark, data_dir))
    in_force = _in_force(tables.demand_ticks(spark, data_dir), snaps)
    used = snaps.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    current = current_order_lines(tables.order_landing(spark, data_dir))
    impacts = model_ops.snapshot_impacts(used, scan=snaps)
    return O.credited_lines(
        current, in_force, tables.shoppers(spark, data_dir), tables.product_catalog(spark, data_dir), impacts, rules, hours
    )


def campaign_sales_corrections(spark: SparkSession, data_dir: str, rules: C.CampaignRules = DEFAULT_RULES) -> DataFrame:
    """What to add, withdraw or reprice among published sales because the stream missed late messages.

    Writes the corrections as a table in the work area and returns it.
    """
    messages = tables.model_messages(spark, data_dir)
    base = run_path(spark, "sales_corrections")
    accepted = model_ops.accepted_messages(messages).select("seq", "publish_ts").dropDuplicates(["seq"])
    accepted.write.parquet(f"{base}/accepted")
    accepted = spark.read.parquet(f"{base}/accepted")
    on_time = accepted.join(late_accepted(accepted).select("seq"), "seq", "left_anti")
    ticks = tables.demand_ticks(spark, data_dir)
    old = _in_force(ticks, model_ops.window_winners(on_time)).select("tick_id", "day_value", F.col("seq").alias("old_seq"))
    new = _in_force(ticks, model_ops.window_winners(accepted)).select("tick_id", F.col("seq").alias("new_seq"))
    old.join(new, "tick_id").filter(~F.col("old_seq").eqNullSafe(F.col("new_seq"))).write.parquet(f"{base}/ticks")
    missed = spark.read.parquet(f"{base}/ticks")
    seqs = missed.select(F.explode(F.array("old_seq", "new_seq")).alias("seq")).distinct()
    model_ops.model_impacts(messages.join(seqs, "seq", "left_semi")).write.parquet(f"{base}/impacts")
    impacts = spark.read.parquet(f"{base}/impacts")
    found = O.sale_corrections(missed, tables.shoppers(spark, data_dir), tables.product_catalog(spark, data_dir), impacts, rules)
    found.write.parquet(f"{base}/corrections")
    return spark.read.parquet(f"{base}/corrections")


def campaign_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: dict[str, C.CampaignRules] = SCENARIOS,
    target_of: Callable[[str], tuple[str, str]] | None = None,
) -> DataFrame:
    """Run the campaign under several sets of rules, write each one's sales and compare totals.

    ``target_of`` gives the format and the path for a scenario's sales; by
    default they are Parquet tables in the work area.  A path that holds
    anything already is an error.
    """
    base = run_path(spark, "scenarios")
    target_of = target_of or (lambda name: ("parquet", f"{base}/sales/{name}"))
    ticks, shoppers = tables.demand_ticks(spark, data_dir), tables.shoppers(spark, data_dir)
    catalog = tables.product_catalog(spark, data_dir)
    snaps = written_snapshots(spark, tables.model_messages(spark, data_dir))
    _in_force(ticks, snaps).write.parquet(f"{base}/ticks")
    in_force = spark.read.parquet(f"{base}/ticks")
    used = snaps.join(in_force.select("window_start").distinct(), "window_start", "left_semi")
    model_ops.snapshot_impacts(used, scan=snaps).write.parquet(f"{base}/impacts")
    impacts = spark.read.parquet(f"{base}/impacts")

    def totals(name: str, rules: C.CampaignRules) -> DataFrame:
        kind, path = target_of(name)
        sales = C.as_of_sales(in_force, shoppers, catalog, impacts, rules).select(*C.SALE_COLUMNS)
        sales.write.format(kind).save(path)
        written = spark.read.format(kind).schema(sales.schema).load(path)
        priced = written.join(catalog.select("product_id", F.col("product_price").alias("catalog_price")), "product_id")
        return priced.agg(
            F.lit(name).alias("scenario"),
            F.count("*").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.coalesce(F.sum("product_price"), F.lit(0.0)).alias("sum_price"),
            F.coalesce(F.sum(F.col("catalog_price") - F.col("product_price")), F.lit(0.0)).alias("sum_discount"),
        )

    return reduce(DataFrame.unionByName, [totals(name, rules) for name, rules in scenarios.items()])


# Reference SQL (DuckDB) stating what the jobs above return.

BEST_OFFER_MAILING_SQL = "WITH" + _CAMPAIGN_CTE + f"""
, contact AS ({CONTACTABLE_CUSTOMERS_SQL}),
current_shoppers AS ({LATEST_SHOPPER_RECORD_SQL}),
offers AS (
    SELECT c.customer_id, c.email, p.product_id, p.product_name, p.product_price, coalesce(m.impact, 1e-2) AS impact
    FROM contact c JOIN current_shoppers s USING (customer_id) CROSS JOIN product_catalog p
    LEFT JOIN latest_model m ON m.customer_id = c.customer_id AND m.product_id = p.product_id
    WHERE s.seed * 10 / 10e0 > 100
)
SELECT customer_id, email, product_id, product_name, product_price * (1e0 - impact * 5e-1) AS offer_price
FROM offers WHERE impact * 10 >= 1e-1 AND product_price * (1e0 - impact * 5e-1) > 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY impact DESC, product_price DESC, product_id) = 1
"""

REPURCHASE_REMINDERS_SQL = f"""
WITH contact AS ({CONTACTABLE_CUSTOMERS_SQL}),
cur AS ({ORDER_UPSERT_SQL}),
purchases AS (
    SELECT customer_id, product_id, order_date FROM past_orders WHERE order_quantity > 0
    UNION ALL SELECT customer_id, product_id, order_date FROM cur WHERE order_quantity > 0
),
days AS (
    SELECT DISTINCT customer_id, product_id, (order_date AT TIME ZONE 'UTC')::DATE AS day
    FROM purchases WHERE (order_date AT TIME ZONE 'UTC')::DATE < DATE '2025-05-15'
),
pairs AS (
    SELECT customer_id, product_id, count(*) AS n_days, max(day) AS last_day,
           datediff('day', min(day), max(day)) / (count(*) - 1)::DOUBLE AS mean_gap
    FROM days GROUP BY customer_id, product_id HAVING count(*) >= 3
)
SELECT customer_id, email, product_id, n_days::BIGINT AS n_days, strftime(last_day, '%Y-%m-%d') AS last_day, mean_gap,
       strftime(last_day + floor(mean_gap)::INTEGER, '%Y-%m-%d') AS due_day
FROM pairs JOIN contact USING (customer_id)
WHERE last_day + floor(mean_gap)::INTEGER <= DATE '2025-05-15'
"""

CAMPAIGN_ATTRIBUTION_SQL = "WITH" + _CAMPAIGN_CTE + f"""
, lines AS ({ORDER_UPSERT_SQL})
SELECT l.order_id, l.product_id, l.customer_id, s.tick_id, s.product_price AS offer_price, l.product_price AS paid_price
FROM lines l JOIN asof_sales s ON s.customer_id = l.customer_id AND s.product_id = l.product_id
JOIN demand_ticks t ON t.tick_id = s.tick_id AND t.tick_ts <= l.order_date AND l.order_date < t.tick_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY l.order_id, l.product_id ORDER BY t.tick_ts DESC, t.tick_id DESC) = 1
"""

CAMPAIGN_SALES_CORRECTIONS_SQL = "WITH" + _CAMPAIGN_CTE + """
, marked AS (
    SELECT seq, publish_ts, window_start,
           max(publish_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM accepted
),
streamed_snaps AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, arg_max(seq, (epoch_us(publish_ts), seq)) AS seq
    FROM marked WHERE watermark IS NULL OR window_start + INTERVAL 60 SECOND > watermark GROUP BY window_start
),
streamed_ticks AS (
    SELECT t.tick_id, t.day_value, s.seq FROM demand_ticks t ASOF LEFT JOIN streamed_snaps s ON t.tick_ts >= s.window_end
),
streamed AS (
    SELECT DISTINCT t.tick_id, c.customer_id, p.product_id, p.product_price * (1e0 - coalesce(i.impact, 1e-2) * 5e-1) AS price
    FROM streamed_ticks t JOIN shoppers c ON c.seed * t.day_value / 10e0 > 100 CROSS JOIN product_catalog p
    LEFT JOIN impacts i ON i.seq = t.seq AND i.customer_id = c.customer_id AND i.product_id = p.product_id
    WHERE coalesce(i.impact, 1e-2) * t.day_value >= 1e-1
),
corrected AS (SELECT DISTINCT tick_id, customer_id, product_id, product_price AS price FROM asof_sales)
SELECT tick_id, customer_id, product_id,
       CASE WHEN s.price IS NULL THEN 'add' WHEN c.price IS NULL THEN 'withdraw' ELSE 'reprice' END AS kind,
       s.price AS streamed_price, c.price AS corrected_price
FROM streamed s FULL JOIN corrected c USING (tick_id, customer_id, product_id)
WHERE s.price IS DISTINCT FROM c.price
"""

CAMPAIGN_SCENARIOS_SQL = "WITH" + _CAMPAIGN_CTE + """
, scenarios(scenario, min_score, discount, default_impact) AS (
    VALUES ('reference', 1e-1, 5e-1, 1e-2), ('half_discount', 1e-1, 25e-2, 1e-2),
           ('high_score', 2e-1, 5e-1, 1e-2), ('model_only', 1e-1, 5e-1, 0e0)
),
scored AS (
    SELECT x.scenario, e.customer_id, p.product_price AS catalog_price,
           p.product_price * (1e0 - coalesce(m.impact, x.default_impact) * x.discount) AS price
    FROM scenarios x CROSS JOIN eligible e CROSS JOIN product_catalog p
    LEFT JOIN snap_impacts m ON m.window_start = e.window_start AND m.customer_id = e.customer_id AND m.product_id = p.product_id
    WHERE coalesce(m.impact, x.default_impact) * e.day_value >= x.min_score
)
SELECT x.scenario, count(s.customer_id)::BIGINT AS n_sales, count(DISTINCT s.customer_id)::BIGINT AS n_customers,
       coalesce(sum(s.price), 0e0) AS sum_price, coalesce(sum(s.catalog_price - s.price), 0e0) AS sum_discount
FROM scenarios x LEFT JOIN scored s USING (scenario) GROUP BY x.scenario
"""
