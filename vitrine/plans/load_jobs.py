"""Daily loads of landing files into the raw tables, and the current-orders merge."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import loads as L
from vitrine.operators import orders as O
from vitrine.operators.partitioning import splits
from vitrine.plans.catalog_jobs import fresh_namespaces
from vitrine.plans import order_jobs
from vitrine.session import run_path
from vitrine.sources import catalog as CAT
from vitrine.sources import tables

DEFAULT_ORDER_RUN = "2025-05-03T06:00:00Z"
DEFAULT_PRODUCT_RUN = "2025-05-02T06:00:00Z"
PRODUCT_FEED_COLUMNS = ["product_id", "name", "description", "price", "dt_refe"]


def _provisioned(spark: SparkSession, data_dir: str, spec_set: str, table_id: str, namespace_of) -> str:
    spec = next(
        s for s in CAT.load_spec_set(tables.table_specs(spark, data_dir), spec_set) if s.table_id == table_id
    )
    database = namespace_of(spec.dataset_id)
    CAT.ensure_table(spark, database, spec)
    return database


def load_date_filter(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_ORDER_RUN) -> DataFrame:
    """The landing lines of the run date, without the load-date column."""
    selected = L.select_load_date(tables.order_landing(spark, data_dir), run_ts)
    return selected.select(*O.ORDER_COLUMNS)


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: null counts per required order column and whether it would load."""
    return L.required_null_counts(tables.order_landing(spark, data_dir), O.ORDER_COLUMNS)


def _append_or_empty(spark: SparkSession, batch: DataFrame, database: str, table: str) -> DataFrame:
    try:
        return L.checked_append(spark, batch, database, table)
    except L.LoadRejected:
        target = spark.table(CAT.quoted(database, table))
        return spark.createDataFrame([], target.schema)


def daily_order_load(
    spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_ORDER_RUN, namespace_of=None
) -> DataFrame:
    """Append the run date's landing lines to raw_data.orders; all or nothing.

    Returns the appended rows, or no rows when a required value is null.
    """
    namespace_of = namespace_of or fresh_namespaces()
    database = _provisioned(spark, data_dir, "canonical", "orders", namespace_of)
    batch = L.select_load_date(tables.order_landing(spark, data_dir), run_ts).drop(L.LOAD_DATE)
    return _append_or_empty(spark, batch, database, "orders")


def daily_product_load(
    spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_PRODUCT_RUN, namespace_of=None
) -> DataFrame:
    """Append the run date's product feed rows to raw_data.products; all or nothing."""
    namespace_of = namespace_of or fresh_namespaces()
    database = _provisioned(spark, data_dir, "inline", "products", namespace_of)
    batch = L.select_load_date(tables.product_feed(spark, data_dir), run_ts).drop(L.LOAD_DATE)
    return _append_or_empty(spark, batch, database, "products")


def order_load_quarantine(
    spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_ORDER_RUN, namespace_of=None
) -> DataFrame:
    """Load one date: valid lines to raw_data.orders, lines with nulls to
    raw_data.orders_rejects with the null column names as the reason."""
    namespace_of = namespace_of or fresh_namespaces()
    database = _provisioned(spark, data_dir, "canonical", "orders", namespace_of)
    selected = L.select_load_date(tables.order_landing(spark, data_dir), run_ts)
    marked = selected.select(
        *O.ORDER_COLUMNS,
        F.col(L.LOAD_DATE).alias("load_date"),
        L.null_columns(O.ORDER_COLUMNS).alias("reason"),
    )
    marked.filter(F.col("reason").isNull()).select(*O.ORDER_COLUMNS).write.insertInto(
        CAT.quoted(database, "orders")
    )
    marked.filter(F.col("reason").isNotNull()).write.mode("append").format("parquet").saveAsTable(
        CAT.quoted(database, "orders_rejects")
    )
    return marked


def reload_order_dates(spark: SparkSession, landing: DataFrame, database: str, table: str, dates: list[str]) -> None:
    """Replace each listed date's partition with that date's complete landing lines.

    One dynamic-partition overwrite rewrites the listed dates that have
    lines and leaves every other partition alone; listed dates left without
    lines are dropped.  Reruns, in any order, give the same table.
    """
    qualified = CAT.quoted(database, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} (order_id string, customer_id string, product_id string, "
        "product_price double, order_quantity bigint, order_date timestamp, load_date string) "
        "USING parquet PARTITIONED BY (load_date)"
    )
    batch = landing.filter(~L.any_null(O.ORDER_COLUMNS) & F.col(L.LOAD_DATE).isin(dates)).select(
        *O.ORDER_COLUMNS, F.col(L.LOAD_DATE).alias("load_date")
    )
    # One row per listed date that has lines now; the table may still hold older lines of the others.
    present = {r[0] for r in batch.select("load_date").distinct().collect()}
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        batch.write.insertInto(qualified, overwrite=True)
    for day in dates:
        if day not in present:
            spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS PARTITION (load_date = {CAT._sql_text(day)})")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of one statement, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def order_reload_by_date(spark: SparkSession, data_dir: str, namespace_of=None) -> DataFrame:
    """Reload every non-empty load date twice into raw_data.orders_by_load; return the table."""
    namespace_of = namespace_of or fresh_namespaces()
    database = namespace_of("raw_data")
    CAT.ensure_namespace(spark, database)
    landing = tables.order_landing(spark, data_dir)
    # One row per load day: the list of partitions to rebuild.
    dates = sorted(
        r[0] for r in landing.select(L.LOAD_DATE).filter(F.col(L.LOAD_DATE) != "").distinct().collect()
    )
    for _ in range(2):
        reload_order_dates(spark, landing, database, "orders_by_load", dates)
    return spark.table(CAT.quoted(database, "orders_by_load")).select(*O.ORDER_COLUMNS, "load_date")


LINES_PER_PART = 2_000_000  # lines of the first load that share a partition of the current table
MIN_PARTS = 16
_PARTS_PROPERTY = "vitrine.key_parts"
_CURRENT_COLUMNS = [*O.ORDER_COLUMNS, "load_date"]


def _key_part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*O.KEY), F.lit(parts)).cast("int")


def _dealt(lines: DataFrame, parts: int) -> DataFrame:
    """Lines with their ``key_part``, the lines of each part in a partition of their own."""
    return lines.withColumn("key_part", _key_part(parts)).repartitionById(parts, F.col("key_part"))


def merge_current_orders(spark: SparkSession, incoming: DataFrame, database: str, table: str = "orders_current") -> DataFrame:
    """Merge landing lines into the current orders table by (order_id, product_id).

    New keys are inserted and a key's line is replaced when the incoming line
    wins (later load date, then more units, then higher price).  The table is
    partitioned by a hash of the key.  A load reads only the partitions its
    keys fall into and rewrites only those in which a line wins, so a small
    load leaves most files alone, and one that repeats writes nothing.

    The first load fixes the number of partitions by its size, and each is
    written by a task of its own, since writing sorts its lines.  Spark moves
    rewritten partitions into place after all of them are complete.
    """
    qualified = CAT.quoted(database, table)
    best = O.current_order_lines(incoming)
    if not spark.catalog.tableExists(qualified):
        parts = max(MIN_PARTS, splits(incoming, LINES_PER_PART))
        spark.sql(
            f"CREATE TABLE {qualified} (order_id string, customer_id string, product_id string, product_price double, "
            "order_quantity bigint, order_date timestamp, load_date string, key_part int) "
            f"USING parquet PARTITIONED BY (key_part) TBLPROPERTIES ('{_PARTS_PROPERTY}' = '{parts}')"
        )
        _dealt(best, parts).write.insertInto(qualified)
        return spark.table(qualified).select(_CURRENT_COLUMNS)
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {qualified} ('{_PARTS_PROPERTY}')").first()["value"])
    path = run_path(spark, "order_merge")
    best.withColumn("key_part", _key_part(parts)).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    current = spark.table(qualified)
    same_key = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ["key_part", *O.KEY]]
    reached = current.filter(F.col("key_part").isin(_parts_of(lines)))
    compared = lines.alias("new").join(reached.alias("old"), same_key, "left")
    compared.filter(O.beats("new", "old")).select("new.*").write.parquet(f"{path}/winners")
    winners = spark.read.parquet(f"{path}/winners")
    changed = _parts_of(winners)
    if changed:
        kept = current.filter(F.col("key_part").isin(changed)).join(winners, ["key_part", *O.KEY], "left_anti")
        rewritten = kept.select(winners.columns).unionByName(winners)
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            place = F.array_position(F.lit(changed), F.col("key_part")).cast("int") - 1
            rewritten.repartitionById(len(changed), place).write.insertInto(qualified, overwrite=True)
    return spark.table(qualified).select(_CURRENT_COLUMNS)


def _parts_of(lines: DataFrame) -> list[int]:
    """The partitions that ``lines`` fall into: at most as many as the table has."""
    return sorted(r.key_part for r in lines.select("key_part").distinct().collect())


def order_upsert(spark: SparkSession, data_dir: str, namespace_of=None) -> DataFrame:
    """Merge all landing lines into raw_data.orders_current; return the table."""
    namespace_of = namespace_of or fresh_namespaces()
    database = namespace_of("raw_data")
    CAT.ensure_namespace(spark, database)
    return merge_current_orders(spark, tables.order_landing(spark, data_dir), database)


# order_upsert returns the current lines, which the order jobs define.
ORDER_UPSERT_SQL = order_jobs.ORDER_UPSERT_SQL

LOAD_DATE_FILTER_SQL = """
SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date
FROM order_landing WHERE dt_refe_crga = '2025-05-03'
"""

REQUIRED_FIELD_CHECK_SQL = """
SELECT dt_refe_crga AS load_date, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_id,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id,
       count(*) FILTER (WHERE product_price IS NULL)::BIGINT AS null_product_price,
       count(*) FILTER (WHERE order_quantity IS NULL)::BIGINT AS null_order_quantity,
       count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_order_date,
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
             OR product_price IS NULL OR order_quantity IS NULL OR order_date IS NULL)::BIGINT AS n_bad_lines,
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
             OR product_price IS NULL OR order_quantity IS NULL OR order_date IS NULL) = 0 AS loadable
FROM order_landing GROUP BY dt_refe_crga
"""

ORDER_LOAD_QUARANTINE_SQL = """
SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date,
       dt_refe_crga AS load_date,
       nullif(concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN product_id IS NULL THEN 'product_id' END,
           CASE WHEN product_price IS NULL THEN 'product_price' END,
           CASE WHEN order_quantity IS NULL THEN 'order_quantity' END,
           CASE WHEN order_date IS NULL THEN 'order_date' END), '') AS reason
FROM order_landing WHERE dt_refe_crga = '2025-05-03'
"""

ORDER_RELOAD_BY_DATE_SQL = """
SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date, dt_refe_crga AS load_date
FROM order_landing
WHERE dt_refe_crga <> '' AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
"""


DAILY_ORDER_LOAD_SQL = """
SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date
FROM order_landing
WHERE dt_refe_crga = '2025-05-03'
  AND NOT EXISTS (
      SELECT 1 FROM order_landing
      WHERE dt_refe_crga = '2025-05-03'
        AND (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
             OR product_price IS NULL OR order_quantity IS NULL OR order_date IS NULL))
"""

DAILY_PRODUCT_LOAD_SQL = """
SELECT product_id, name, description, price, dt_refe
FROM product_feed
WHERE dt_refe_crga = '2025-05-02'
  AND NOT EXISTS (
      SELECT 1 FROM product_feed
      WHERE dt_refe_crga = '2025-05-02'
        AND (product_id IS NULL OR name IS NULL OR price IS NULL OR dt_refe IS NULL))
"""
