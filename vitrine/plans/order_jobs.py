"""Jobs over landing order lines: current lines, dedup, quality and sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day_text
from vitrine.operators import orders as O
from vitrine.sources import tables

# Recency in RFM scoring is measured up to the end of the landing period.
RFM_AS_OF_MICROS = 1_747_267_200_000_000  # 2025-05-15 00:00:00 UTC


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_landing(spark, data_dir)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.current_order_lines(_landing(spark, data_dir))


def order_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct landing line."""
    return O.order_line_dedup(_landing(spark, data_dir))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: repeated, late, corrected, unknown-product, zero-quantity lines."""
    return O.landing_quality_report(_landing(spark, data_dir), tables.product_catalog(spark, data_dir))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landing lines loaded after their order day, with the delay."""
    return O.late_order_arrivals(_landing(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per order day and product."""
    return O.daily_revenue(_current(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, units, revenue and first/last order per customer."""
    return O.customer_order_summary(_current(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest revenue."""
    return O.top_customers_by_revenue(_current(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products by units on each order day."""
    return O.top_products_per_day(_current(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of distinct products."""
    return O.basket_size_distribution(_current(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase counts with support, confidence and lift."""
    return O.product_pair_affinity(_current(spark, data_dir))


def price_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines paid at a price other than the catalog's."""
    return O.price_mismatch_lines(_current(spark, data_dir), tables.product_catalog(spark, data_dir))


def order_price_asof_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line with the feed price in force on its order day."""
    return O.order_price_asof_feed(_current(spark, data_dir), tables.product_feed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order-day cohort active on each later day."""
    return O.cohort_retention(_current(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return O.rfm_segments(_current(spark, data_dir), RFM_AS_OF_MICROS)


def reprice_landing_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every landing line with the catalog price of its product (null when unknown)."""
    return O.reprice_landing_lines(_landing(spark, data_dir), tables.product_catalog(spark, data_dir), strict)


def approx_daily_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per order day (HyperLogLog++, 1% relative error)."""
    lines = _landing(spark, data_dir).filter(F.col("customer_id").isNotNull())
    return lines.groupBy(utc_day_text(F.col("order_date")).alias("order_day")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per order day."""
    values = O.order_values(_current(spark, data_dir))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], 10_000)
    per_day = values.groupBy(utc_day_text(F.col("order_date")).alias("order_day")).agg(q.alias("q"))
    return per_day.select(
        "order_day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_customers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all landing lines.

    Counts are exact: a partial aggregation per task reduces the lines to one
    row per customer before the shuffle, so even the reseller account holding
    a tenth of all lines costs one row per task.
    """
    lines = _landing(spark, data_dir).filter(F.col("customer_id").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select("customer_id", (F.col("n") / total).alias("approx_share"))
    return shares.filter(F.col("approx_share") >= F.lit(min_share))


# Reference SQL (DuckDB) stating what the jobs above return.

_CURRENT_CTE = """
complete AS (
    SELECT * FROM order_landing
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND product_price IS NOT NULL AND order_quantity IS NOT NULL AND order_date IS NOT NULL
),
cur AS (
    SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date,
           dt_refe_crga AS load_date,
           strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_day
    FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY dt_refe_crga DESC NULLS LAST, order_quantity DESC, product_price DESC,
                 customer_id DESC, order_date DESC) = 1
)
"""

ORDER_UPSERT_SQL = "WITH" + _CURRENT_CTE + """
SELECT order_id, customer_id, product_id, product_price, order_quantity, order_date, load_date FROM cur
"""

ORDER_LINE_DEDUP_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, product_price, order_quantity, order_date, dt_refe_crga
FROM order_landing
"""

LATE_ORDER_ARRIVALS_SQL = """
SELECT order_id, product_id, order_date, dt_refe_crga,
       datediff('day', (order_date AT TIME ZONE 'UTC')::DATE, dt_refe_crga::DATE)::BIGINT AS days_late
FROM (SELECT DISTINCT * FROM order_landing)
WHERE dt_refe_crga <> '' AND dt_refe_crga > strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%d')
"""

LANDING_QUALITY_REPORT_SQL = """
WITH keys AS (
    SELECT order_id, product_id FROM (SELECT DISTINCT * FROM order_landing)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id HAVING count(*) >= 2
),
base AS (
    SELECT dt_refe_crga AS load_date, count(*) AS n_lines,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_landing d WHERE d.dt_refe_crga = o.dt_refe_crga)) AS n_repeats,
           count(*) FILTER (WHERE dt_refe_crga > strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%d')) AS n_late,
           count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)) AS n_unknown_product,
           count(*) FILTER (WHERE order_quantity = 0) AS n_zero_qty
    FROM order_landing o GROUP BY dt_refe_crga
),
corr AS (
    SELECT o.dt_refe_crga AS load_date, count(DISTINCT (o.order_id, o.product_id)) AS n_corrections
    FROM order_landing o JOIN keys k USING (order_id, product_id)
    GROUP BY o.dt_refe_crga
)
SELECT b.load_date, b.n_lines::BIGINT AS n_lines, b.n_repeats::BIGINT AS n_repeats, b.n_late::BIGINT AS n_late,
       b.n_unknown_product::BIGINT AS n_unknown_product, b.n_zero_qty::BIGINT AS n_zero_qty,
       coalesce(c.n_corrections, 0)::BIGINT AS n_corrections
FROM base b LEFT JOIN corr c USING (load_date)
"""

DAILY_REVENUE_SQL = "WITH" + _CURRENT_CTE + """
SELECT order_day, product_id, count(DISTINCT order_id)::BIGINT AS n_orders,
       sum(order_quantity)::BIGINT AS units, sum(product_price * order_quantity) AS revenue
FROM cur GROUP BY order_day, product_id
"""

CUSTOMER_ORDER_SUMMARY_SQL = "WITH" + _CURRENT_CTE + """
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS n_orders, count(*)::BIGINT AS n_lines,
       sum(order_quantity)::BIGINT AS units, sum(product_price * order_quantity) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM cur GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = "WITH" + _CURRENT_CTE + """
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id ASC)::BIGINT AS rank, customer_id, revenue, n_orders
FROM (SELECT customer_id, sum(product_price * order_quantity) AS revenue,
             count(DISTINCT order_id)::BIGINT AS n_orders FROM cur GROUP BY customer_id)
ORDER BY rank LIMIT 100
"""

TOP_PRODUCTS_PER_DAY_SQL = "WITH" + _CURRENT_CTE + """
SELECT order_day, rank, product_id, units FROM (
    SELECT order_day, product_id, units,
           row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product_id ASC)::BIGINT AS rank
    FROM (SELECT order_day, product_id, sum(order_quantity)::BIGINT AS units FROM cur GROUP BY order_day, product_id)
) WHERE rank <= 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = "WITH" + _CURRENT_CTE + """
SELECT basket_size, n_orders, n_orders / sum(n_orders) OVER () AS share FROM (
    SELECT basket_size::BIGINT AS basket_size, count(*)::BIGINT AS n_orders
    FROM (SELECT order_id, count(*) AS basket_size FROM cur GROUP BY order_id) GROUP BY basket_size
)
"""

PRODUCT_PAIR_AFFINITY_SQL = "WITH" + _CURRENT_CTE + """
, n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM cur),
np AS (SELECT product_id, count(DISTINCT order_id) AS c FROM cur GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS n_both
    FROM cur a JOIN cur b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.n_both::BIGINT AS n_both, p.n_both / n.n AS support,
       p.n_both / na.c AS confidence, (p.n_both / n.n) / ((na.c / n.n) * (nb.c / n.n)) AS lift
FROM pairs p, n, np na, np nb WHERE na.product_id = p.product_a AND nb.product_id = p.product_b
"""

PRICE_MISMATCH_LINES_SQL = "WITH" + _CURRENT_CTE + """
SELECT c.order_id, c.product_id, c.product_price AS paid_price, p.product_price AS catalog_price,
       1e0 - c.product_price / p.product_price AS discount_rate
FROM cur c JOIN product_catalog p USING (product_id)
WHERE abs(c.product_price - p.product_price) > 0.005e0
"""

ORDER_PRICE_ASOF_FEED_SQL = "WITH" + _CURRENT_CTE + """
, feed AS (
    SELECT product_id, dt_refe, arg_max(price, (dt_refe_crga, price)) AS price
    FROM product_feed WHERE price IS NOT NULL GROUP BY product_id, dt_refe
)
SELECT c.order_id, c.product_id, c.order_date, c.product_price AS paid_price,
       f.price AS feed_price, f.dt_refe AS feed_date
FROM cur c ASOF LEFT JOIN feed f ON c.product_id = f.product_id AND c.order_day >= f.dt_refe
"""

COHORT_RETENTION_SQL = "WITH" + _CURRENT_CTE + """
, active AS (SELECT DISTINCT customer_id, order_day::DATE AS day FROM cur),
firsts AS (SELECT customer_id, min(day) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m-%d') AS cohort_day, datediff('day', f.cohort, a.day)::BIGINT AS day_offset,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS n_active
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY f.cohort, a.day, s.cohort_size
"""

RFM_SEGMENTS_SQL = "WITH" + _CURRENT_CTE + """
, per AS (
    SELECT customer_id,
           floor((epoch_us(TIMESTAMPTZ '2025-05-15 00:00:00+00') - epoch_us(max(order_date))) / 86400000000)::BIGINT AS recency_days,
           count(DISTINCT order_id)::BIGINT AS frequency, sum(product_price * order_quantity) AS monetary
    FROM cur GROUP BY customer_id
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days DESC, customer_id) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS fr,
           row_number() OVER (ORDER BY monetary, customer_id) AS mr
    FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rr - 1) / n))::BIGINT AS r_score,
       (1 + floor(5 * (fr - 1) / n))::BIGINT AS f_score,
       (1 + floor(5 * (mr - 1) / n))::BIGINT AS m_score
FROM ranked
"""

REPRICE_LANDING_LINES_SQL = """
SELECT o.order_id, o.product_id, o.product_price AS paid_price, p.product_price AS catalog_price
FROM order_landing o LEFT JOIN product_catalog p USING (product_id)
WHERE o.product_id IS NOT NULL
"""
