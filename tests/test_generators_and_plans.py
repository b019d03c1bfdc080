"""Generator invariants and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.functions.draws import seeded_hash
from vitrine.operators import synthetic
from vitrine.plans import campaign_jobs, load_jobs, model_jobs, order_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plans_have_no_python_and_no_cartesian_product(spark):
    d = scale_dir("sf0.001")
    for df in (campaign_jobs.campaign_sales(spark, d), campaign_jobs.as_of_sales(spark, d),
               model_jobs.model_impacts(spark, d), order_jobs.product_pair_affinity(spark, d)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_load_filter_reaches_the_scan(spark):
    plan = _plan(load_jobs.load_date_filter(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(dt_refe_crga), EqualTo(dt_refe_crga,2025-05-03)]" in plan


def test_sale_quantities_are_uniform_and_stable(spark):
    d = scale_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        a = campaign_jobs.campaign_sales(spark, d)
        counts = {r.order_quantity: r["count"] for r in a.groupBy("order_quantity").count().collect()}
        keyed_a = sorted(a.select("tick_id", "customer_id", "product_id", "order_quantity").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        keyed_b = sorted(campaign_jobs.campaign_sales(spark, d).select(
            "tick_id", "customer_id", "product_id", "order_quantity").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert keyed_a == keyed_b
    total = sum(counts.values())
    assert set(counts) == {1, 2, 3}
    assert all(abs(n / total - 1 / 3) < 0.01 for n in counts.values())


def test_ticks_are_the_broadcast_side_of_the_fan_out(spark):
    lines = _plan(campaign_jobs.eligible_customers(spark, scale_dir("sf0.001"))).split("\n")
    at = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "day_value" in line)
    assert "BuildRight" in lines[at]
    exchange = next(i for i in range(at + 1, len(lines)) if "BroadcastExchange" in lines[i])
    first_scan = next(line for line in lines[exchange:] if "FileScan" in line)
    assert "demand_ticks" in first_scan


def test_newest_minute_filter_reaches_the_message_scan(spark):
    from pyspark.sql import functions as F

    from vitrine.operators import model as M
    from vitrine.sources import tables

    messages = tables.model_messages(spark, scale_dir("sf0.001"))
    newest = messages.agg(F.max("publish_ts")).first()[0]
    recent = M.accepted_messages(messages.filter(F.col("publish_ts") >= F.lit(newest)))
    assert "GreaterThanOrEqual(publish_ts" in _plan(recent)


@pytest.mark.parametrize("ranges", [1, 4, synthetic.HASH_RANGES])
def test_samples_of_every_size_follow_the_hash_order(spark, monkeypatch, ranges):
    monkeypatch.setattr(synthetic, "HASH_RANGES", ranges)
    shoppers = spark.range(300).select(F.format_string("%05d", F.col("id") % 200).alias("customer_id"))
    drawn = shoppers.distinct().select("customer_id", seeded_hash(7, "sample", F.col("customer_id")).alias("h")).collect()
    order = [r.customer_id for r in sorted(drawn, key=lambda r: (r.h, r.customer_id))]
    for k in (0, 1, 60, 200, 500):
        sample = synthetic.sample_customers(shoppers, k, 7).collect()
        assert [r.customer_id for r in sorted(sample, key=lambda r: r.i)] == order[:k]
        assert sorted(r.i for r in sample) == list(range(min(k, 200)))
