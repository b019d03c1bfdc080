"""Approximate queries against exact answers; the learned model by round trip and hold-out."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.functions.dates import utc_day_text
from vitrine.operators import orders as O
from vitrine.plans import learning_jobs, order_jobs
from vitrine.sources import tables


def test_distinct_buyers_within_five_percent(spark):
    d = scale_dir("sf0.01")
    approx = {r.order_day: r.approx_buyers for r in order_jobs.approx_daily_distinct_buyers(spark, d).collect()}
    lines = tables.order_landing(spark, d).filter(F.col("customer_id").isNotNull())
    exact = {r.d: r.n for r in lines.groupBy(utc_day_text(F.col("order_date")).alias("d")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_order_value_quantiles_within_rank_tolerance(spark):
    d = scale_dir("sf0.01")
    got = {r.order_day: r for r in order_jobs.approx_order_value_quantiles(spark, d).collect()}
    values = O.order_values(O.current_order_lines(tables.order_landing(spark, d)))
    per_day = values.groupBy(utc_day_text(F.col("order_date")).alias("d")).agg(
        F.sort_array(F.collect_list("order_value")).alias("v")).collect()
    assert {r.d for r in per_day} == got.keys()
    for r in per_day:
        n = len(r.v)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            estimate = getattr(got[r.d], name)
            ranks = [i / n for i, v in enumerate(r.v, start=1) if v == estimate]
            assert ranks and min(abs(x - q) for x in ranks) <= 0.01 + 1 / n


def test_heavy_hitters_listed_with_accurate_share(spark):
    d = scale_dir("sf0.01")
    got = {r.customer_id: r.approx_share for r in order_jobs.approx_top_customers(spark, d).collect()}
    lines = tables.order_landing(spark, d).filter(F.col("customer_id").isNotNull())
    total = lines.count()
    exact = {r.customer_id: r.n / total for r in lines.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    assert "000007" in got
    assert all(exact[c] >= 0.005 and abs(got[c] - exact[c]) <= 0.001 for c in got)
    assert all(c in got for c, s in exact.items() if s >= 0.01)


LINE = "order_id string, customer_id string, product_id string, product_price double, order_quantity bigint, order_date timestamp"


def _loyal_orders(spark, first_day):
    """Orders made up for the test: each customer always buys one product of their own."""
    rows = [
        (f"{c:03d}{day:02d}", f"{c:06d}", f"{c % 10:02d}", 10.0, 2, first_day + timedelta(days=day, hours=1))
        for c in range(40) for day in range(10)
    ]
    return spark.createDataFrame(rows, LINE)


def test_learned_model_finds_planted_tastes_whatever_the_period(spark):
    shoppers = spark.createDataFrame([(f"{c:06d}",) for c in range(45)], "customer_id string")
    catalog = spark.createDataFrame([(f"{j:02d}",) for j in range(30)], "product_id string")
    models = []
    for first_day in (datetime(2025, 5, 1), datetime(2025, 6, 30)):
        learned = learning_jobs.learned_impacts(_loyal_orders(spark, first_day), shoppers, catalog).collect()
        models.append({(r.customer_id, r.product_id): r.impact for r in learned})
    assert models[0] == models[1] and len(models[0]) == 450
    for c in range(40):
        assert models[0][f"{c:06d}", f"{c % 10:02d}"] > 0.5 > 0.1 > models[0][f"{c:06d}", f"{(c + 1) % 10:02d}"]
    assert models[0]["000044", "03"] == pytest.approx(0.1)  # no orders: the population share


def test_every_learned_customer_is_scored_with_the_learned_impact(spark):
    d = scale_dir("sf0.001")
    model = learning_jobs.learned_impact_model(spark, d)
    shoppers = tables.shoppers(spark, d).select("customer_id").filter("customer_id is not null").distinct()
    assert shoppers.join(model, "customer_id", "left_anti").count() == 0
    assert model.groupBy("customer_id", "product_id").count().filter("count > 1").count() == 0
    assert model.filter((F.col("impact") < 0) | (F.col("impact") > 1)).count() == 0


def test_learned_model_is_no_worse_than_the_prior_on_held_out_days(spark):
    row = learning_jobs.holdout_lift(spark, scale_dir("sf0.01")).first()
    assert row.n_customers > 0
    assert row.model_hit_rate >= row.prior_hit_rate - 1e-9
