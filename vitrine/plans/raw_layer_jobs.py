"""Loads that keep the raw layer complete: backfill, strict message loads and the revenue log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import MICROS_PER_SECOND, floor_to
from vitrine.operators import loads as L
from vitrine.operators import model as model_ops
from vitrine.operators import orders as O
from vitrine.plans.catalog_jobs import fresh_namespaces
from vitrine.plans.load_jobs import _provisioned
from vitrine.plans.model_jobs import _MESSAGES_CTE
from vitrine.session import run_path
from vitrine.sources import catalog as CAT
from vitrine.sources import tables

LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = "table_name string, load_date string, n_read bigint, n_loaded bigint, n_rejected bigint, finished boolean"


class UnfinishedLoad(RuntimeError):
    """An earlier load was started and never finished, so what it stored is unknown."""


class BatchRefused(ValueError):
    """A batch of model messages holds one that cannot be decoded."""


def _of_dates(dates: list[str | None]) -> Column:
    """Whether a row has one of the load dates; null is a date like any other here."""
    known = F.coalesce(F.col(L.LOAD_DATE).isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(L.LOAD_DATE).isNull() if None in dates else known


def load_new_dates(spark: SparkSession, landed: DataFrame, database: str, table: str) -> None:
    """Load every load date that the load log does not have yet.

    Rows with a null in a required column go to ``<table>_rejects`` with
    their load date and the null columns; all others are appended as they
    are.  Each load is logged before and after it: a load left unfinished by
    a stopped run is reported instead of being repeated on top of its rows.
    """
    log, target = CAT.quoted(database, LOAD_LOG), CAT.quoted(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} ({LOAD_LOG_SCHEMA}) USING parquet")
    # One row per load date, here and below.
    logged = spark.table(log).filter(F.col("table_name") == table).groupBy("load_date").agg(F.max("finished").alias("finished")).collect()
    if open_ := sorted(str(r.load_date) for r in logged if not r.finished):
        raise UnfinishedLoad(f"{database}.{table}: load dates {open_} were started and never finished")
    columns = spark.table(target).columns
    required = [c for c in columns if c in CAT.required_columns(spark, database, table)]
    bad = L.any_null(required)
    new = landed.filter(~_of_dates([r.load_date for r in logged]))
    counts = new.groupBy(L.LOAD_DATE).agg(F.count("*").alias("n"), F.count(F.when(bad, 1)).alias("n_bad")).collect()
    if not counts:
        return

    def log_loads(finished: bool) -> None:
        rows = [(table, r[L.LOAD_DATE], r.n, r.n - r.n_bad, r.n_bad, finished) for r in counts]
        spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.insertInto(log)

    log_loads(finished=False)
    batch = new.filter(_of_dates([r[L.LOAD_DATE] for r in counts]))
    batch.filter(~bad).select(*columns).write.insertInto(target)
    rejects = batch.filter(bad).select(*columns, F.col(L.LOAD_DATE).alias("load_date"), L.null_columns(required).alias("reason"))
    rejects.write.mode("append").format("parquet").saveAsTable(CAT.quoted(database, f"{table}_rejects"))
    log_loads(finished=True)


def fill_raw_layer(spark: SparkSession, data_dir: str, namespace_of: CAT.NamespaceOf) -> str:
    """Provision customers, orders and products and load what has landed since the last run."""
    customers = tables.shoppers(spark, data_dir).withColumn(L.LOAD_DATE, F.lit(""))
    landed = [
        ("canonical", "customers", customers),
        ("canonical", "orders", tables.order_landing(spark, data_dir)),
        ("inline", "products", tables.product_feed(spark, data_dir)),
    ]
    for spec_set, table, rows in landed:
        database = _provisioned(spark, data_dir, spec_set, table, namespace_of)
        load_new_dates(spark, rows, database, table)
    return database


def backfill_raw_layer(spark: SparkSession, data_dir: str, namespace_of: CAT.NamespaceOf | None = None) -> DataFrame:
    """Load everything that has landed into the raw layer, twice; the second run finds nothing to do.

    Returns the load log, one row per table and load date.
    """
    namespace_of = namespace_of or fresh_namespaces()
    for _ in range(2):
        database = fill_raw_layer(spark, data_dir, namespace_of)
    log = spark.table(CAT.quoted(database, LOAD_LOG)).filter("finished")
    return log.select("table_name", "load_date", "n_read", "n_loaded", "n_rejected")


def strict_model_load(spark: SparkSession, data_dir: str, stop: bool = False, namespace_of: CAT.NamespaceOf | None = None) -> DataFrame:
    """Append model messages to raw_data.model_messages, refusing every 60-second batch with an undecodable one.

    With ``stop`` the job fails at the earliest refused batch and stores only
    the batches before it.  Returns one row per batch.
    """
    database = (namespace_of or fresh_namespaces())("raw_data")
    CAT.ensure_namespace(spark, database)
    messages = tables.model_messages(spark, data_dir)
    start = floor_to(F.col("publish_ts"), 60 * MICROS_PER_SECOND).alias("window_start")
    path = run_path(spark, "model_batches")
    model_ops.classify_messages(messages).groupBy(start).agg(
        F.count_distinct("seq").alias("n_messages"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("first_bad_seq"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    batches = found.select("window_start", "n_messages", F.col("first_bad_seq").isNull().alias("loaded"), "first_bad_seq")
    accepted = batches.filter("loaded")
    refused = None
    if stop:
        refused = batches.filter("not loaded").orderBy("window_start").select(F.unix_micros("window_start").alias("start"), "first_bad_seq").first()
        if refused is not None:
            accepted = accepted.filter(F.unix_micros("window_start") < refused.start)
    stored = messages.withColumn("window_start", start).join(accepted, "window_start", "left_semi").dropDuplicates(["seq"])
    stored.select(*messages.columns).write.mode("append").format("parquet").saveAsTable(CAT.quoted(database, "model_messages"))
    if refused is not None:
        raise BatchRefused(f"model message {refused.first_bad_seq} cannot be decoded; its batch and later ones were not stored")
    return batches


def log_restatements(spark: SparkSession, landing: DataFrame, database: str) -> DataFrame:
    """Log how the loads since the last run change each order day's revenue, and refresh the totals per day.

    landing holds all loads so far; load dates arrive in ascending order.
    ``revenue_log`` gets the changes of new load dates, and ``revenue_by_day``
    is rebuilt from each day's last entry.  Returns the log.
    """
    log = CAT.quoted(database, "revenue_log")
    changes = O.revenue_restatements(landing)
    if spark.catalog.tableExists(log):
        last = spark.table(log).agg(F.max("load_date")).first()[0]
        changes = changes.filter(F.col("load_date") > F.lit(last)) if last is not None else changes
    changes.write.mode("append").format("parquet").saveAsTable(log)
    last_entry = F.max_by(F.struct("n_lines", "revenue"), "load_date").alias("day")
    days = spark.table(log).groupBy("order_day").agg(last_entry).select("order_day", "day.*").filter("n_lines > 0")
    days.write.mode("overwrite").format("parquet").saveAsTable(CAT.quoted(database, "revenue_by_day"))
    return spark.table(log)


def revenue_restatements(spark: SparkSession, data_dir: str, namespace_of: CAT.NamespaceOf | None = None) -> DataFrame:
    """The log of how each load date restated the revenue of order days already reported."""
    database = (namespace_of or fresh_namespaces())("raw_data")
    CAT.ensure_namespace(spark, database)
    return log_restatements(spark, tables.order_landing(spark, data_dir), database)


# Reference SQL (DuckDB) stating what the jobs above return.

BACKFILL_RAW_LAYER_SQL = """
WITH required AS (
    SELECT table_id, list(field_name) AS fields FROM table_specs
    WHERE upper(field_mode) = 'REQUIRED' AND spec_set = CASE table_id WHEN 'products' THEN 'inline' ELSE 'canonical' END
    GROUP BY table_id
),
landed AS (
    SELECT 'customers' AS table_name, '' AS load_date, [
        CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN customer_name IS NULL THEN 'customer_name' END,
        CASE WHEN customer_email IS NULL THEN 'customer_email' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
        CASE WHEN seed IS NULL THEN 'seed' END] AS missing
    FROM shoppers
    UNION ALL
    SELECT 'orders', dt_refe_crga, [
        CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN product_price IS NULL THEN 'product_price' END,
        CASE WHEN order_quantity IS NULL THEN 'order_quantity' END, CASE WHEN order_date IS NULL THEN 'order_date' END]
    FROM order_landing
    UNION ALL
    SELECT 'products', dt_refe_crga, [
        CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN description IS NULL THEN 'description' END, CASE WHEN price IS NULL THEN 'price' END,
        CASE WHEN dt_refe IS NULL THEN 'dt_refe' END]
    FROM product_feed
),
judged AS (SELECT table_name, load_date, list_has_any(missing, fields) AS bad FROM landed JOIN required ON table_id = table_name)
SELECT table_name, load_date, count(*)::BIGINT AS n_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS n_loaded,
       count(*) FILTER (WHERE bad)::BIGINT AS n_rejected
FROM judged GROUP BY table_name, load_date
"""

STRICT_MODEL_LOAD_SQL = "WITH" + _MESSAGES_CTE + """
SELECT make_timestamptz((epoch_us(publish_ts) // 60000000) * 60000000) AS window_start, count(*)::BIGINT AS n_messages,
       count(reason) = 0 AS loaded, min(seq) FILTER (WHERE reason IS NOT NULL) AS first_bad_seq
FROM msgs GROUP BY 1
"""

REVENUE_RESTATEMENTS_SQL = """
WITH loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev_load
    FROM (SELECT DISTINCT dt_refe_crga AS load_date FROM order_landing)
),
states AS (
    SELECT l.load_date AS after_load, o.*, strftime(o.order_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_day
    FROM loads l JOIN order_landing o ON o.dt_refe_crga <= l.load_date
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.load_date, order_id, product_id
        ORDER BY dt_refe_crga DESC, order_quantity DESC, product_price DESC, customer_id DESC, order_date DESC) = 1
),
placed AS (SELECT * FROM states WHERE dt_refe_crga = after_load),
touched AS (
    SELECT after_load, order_day FROM placed
    UNION
    SELECT p.after_load, s.order_day FROM placed p JOIN loads l ON l.load_date = p.after_load
    JOIN states s ON s.after_load = l.prev_load AND s.order_id = p.order_id AND s.product_id = p.product_id
),
totals AS (
    SELECT after_load, order_day, count(*) AS n, sum(product_price * order_quantity) AS revenue FROM states GROUP BY after_load, order_day
)
SELECT t.after_load AS load_date, t.order_day, coalesce(b.n, 0)::BIGINT AS prev_lines, coalesce(a.n, 0)::BIGINT AS n_lines,
       coalesce(b.revenue, 0e0) AS prev_revenue, coalesce(a.revenue, 0e0) AS revenue
FROM touched t JOIN loads l ON l.load_date = t.after_load
LEFT JOIN totals a ON a.after_load = t.after_load AND a.order_day = t.order_day
LEFT JOIN totals b ON b.after_load = l.prev_load AND b.order_day = t.order_day
"""
