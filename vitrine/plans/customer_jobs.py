"""Jobs over shoppers and the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import customers as CU
from vitrine.operators import orders as O
from vitrine.operators.products import price_change_impact
from vitrine.operators.products import product_price_history as price_history
from vitrine.session import run_path
from vitrine.sources import tables


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.latest_shopper_record(tables.shoppers(spark, data_dir))


def latest_shopper_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current customers table: one row per customer id."""
    path = run_path(spark, "current_customers")
    _latest(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def contactable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with a usable, normalized email address."""
    return CU.contactable_customers(_latest(spark, data_dir))


def duplicate_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with repeated rows, telling exact repeats from conflicts."""
    return CU.duplicate_customer_report(tables.shoppers(spark, data_dir))


def seed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per propensity band, with emailable and day-10-eligible counts."""
    return CU.seed_distribution(_latest(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers never seen on a landing order line."""
    return CU.customers_without_orders(tables.shoppers(spark, data_dir), tables.order_landing(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose customer or product is unknown."""
    current = O.current_order_lines(tables.order_landing(spark, data_dir))
    return CU.orphan_order_lines(current, tables.shoppers(spark, data_dir), tables.product_catalog(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price validity intervals of every product."""
    path = run_path(spark, "product_price_history")
    price_history(tables.product_feed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feed_price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed price change: old and new price, and units and revenue
    per calendar day over the price run before and the run after it."""
    current = O.current_order_lines(tables.order_landing(spark, data_dir))
    return price_change_impact(price_history(tables.product_feed(spark, data_dir)), current)


# Reference SQL (DuckDB) stating what the jobs above return.

_LATEST_CTE = """
latest AS (
    SELECT * FROM shoppers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created_at DESC NULLS LAST, customer_email DESC NULLS LAST,
                 seed DESC NULLS LAST, customer_name DESC NULLS LAST) = 1
)
"""

LATEST_SHOPPER_RECORD_SQL = "WITH" + _LATEST_CTE + """
SELECT customer_id, customer_name, customer_email, created_at, seed FROM latest
"""

CONTACTABLE_CUSTOMERS_SQL = "WITH" + _LATEST_CTE + r"""
, e AS (
    SELECT customer_id,
           lower(regexp_replace(customer_email,
                 '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS email
    FROM latest
)
SELECT customer_id, email, split_part(email, '@', 2) AS domain FROM e
WHERE email <> '' AND length(email) - length(replace(email, '@', '')) = 1
  AND split_part(email, '@', 1) <> '' AND split_part(email, '@', 2) LIKE '%.%'
"""

DUPLICATE_CUSTOMER_REPORT_SQL = """
SELECT customer_id, count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers d WHERE d.customer_id = s.customer_id))::BIGINT AS n_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers d WHERE d.customer_id = s.customer_id)) > 1 AS conflicting
FROM shoppers s GROUP BY customer_id HAVING count(*) > 1
"""

SEED_DISTRIBUTION_SQL = "WITH" + _LATEST_CTE + r"""
SELECT (floor(seed / 10) * 10)::BIGINT AS seed_band, count(*)::BIGINT AS n_customers,
       count(*) FILTER (WHERE length(trim(customer_email)) > 0)::BIGINT AS n_with_email,
       count(*) FILTER (WHERE seed > 100)::BIGINT AS n_eligible_day10
FROM latest GROUP BY 1
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM shoppers
WHERE customer_id NOT IN (SELECT customer_id FROM order_landing WHERE customer_id IS NOT NULL)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH daily AS (
    SELECT product_id, dt_refe, arg_max(price, (dt_refe_crga, price)) AS price
    FROM product_feed WHERE price IS NOT NULL GROUP BY product_id, dt_refe
),
marked AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt_refe) AS prev FROM daily
),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> price)
SELECT product_id, price, dt_refe AS valid_from,
       lead(dt_refe) OVER (PARTITION BY product_id ORDER BY dt_refe) AS valid_to
FROM starts
"""

ORPHAN_ORDER_LINES_SQL = """
WITH cur AS (
    SELECT * FROM order_landing
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY dt_refe_crga DESC, order_quantity DESC, product_price DESC, customer_id DESC, order_date DESC) = 1
)
SELECT order_id, product_id, customer_id,
       customer_id NOT IN (SELECT customer_id FROM shoppers) AS unknown_customer,
       product_id NOT IN (SELECT product_id FROM product_catalog) AS unknown_product
FROM cur
WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
   OR product_id NOT IN (SELECT product_id FROM product_catalog)
"""

FEED_PRICE_CHANGE_IMPACT_SQL = """
WITH daily_price AS (
    SELECT product_id, dt_refe, arg_max(price, (dt_refe_crga, price)) AS price
    FROM product_feed WHERE price IS NOT NULL GROUP BY product_id, dt_refe
),
marked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt_refe) AS prev FROM daily_price),
runs AS (
    SELECT product_id, price, dt_refe AS valid_from,
           lead(dt_refe) OVER (PARTITION BY product_id ORDER BY dt_refe) AS valid_to
    FROM marked WHERE prev IS NULL OR prev <> price
),
cur AS (
    SELECT * FROM order_landing
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY dt_refe_crga DESC, order_quantity DESC, product_price DESC, customer_id DESC, order_date DESC) = 1
),
daily AS (
    SELECT product_id, (order_date AT TIME ZONE 'UTC')::DATE AS day,
           sum(order_quantity) AS units, sum(product_price * order_quantity) AS revenue
    FROM cur GROUP BY 1, 2
),
bounds AS (
    SELECT r.*, r.valid_from::DATE AS s,
           coalesce(r.valid_to::DATE - 1, (SELECT max(day) FROM daily)) AS e
    FROM runs r
),
stats AS (
    SELECT b.product_id, b.valid_from, b.price,
           greatest(datediff('day', b.s, b.e) + 1, 0)::BIGINT AS n_days,
           coalesce((SELECT sum(units) FROM daily d WHERE d.product_id = b.product_id AND d.day BETWEEN b.s AND b.e), 0)::BIGINT AS units,
           coalesce((SELECT sum(revenue) FROM daily d WHERE d.product_id = b.product_id AND d.day BETWEEN b.s AND b.e), 0e0) AS revenue
    FROM bounds b
),
paired AS (
    SELECT *, lag(price) OVER w AS old_price, lag(n_days) OVER w AS days_before,
           lag(units) OVER w AS units_before, lag(revenue) OVER w AS revenue_before
    FROM stats WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from AS change_date, old_price, price AS new_price, days_before,
       CASE WHEN days_before > 0 THEN units_before / days_before END AS units_per_day_before,
       CASE WHEN days_before > 0 THEN revenue_before / days_before END AS revenue_per_day_before,
       n_days AS days_after,
       CASE WHEN n_days > 0 THEN units / n_days END AS units_per_day_after,
       CASE WHEN n_days > 0 THEN revenue / n_days END AS revenue_per_day_after
FROM paired WHERE old_price IS NOT NULL
"""
