"""The lowest demand level of each gate, and the join that splits a level on both sides."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.operators import campaign as C
from vitrine.operators.partitioning import split_join
from vitrine.plans import campaign_jobs

LEVELS = range(1, 400)


@pytest.mark.parametrize("bound", [0.0, 0.1, 0.3, 7.0, 100.0])
def test_lowest_levels_are_where_the_gates_open(spark, bound):
    draw = random.Random(3)
    impacts = [0.0, -0.0, -0.5, 1e-300, 0.01, 0.1, 0.3, 0.7, 2.5, 1e9, *[draw.choice([1, 0.01, 0.3]) * draw.randint(1, 99) / 100 for _ in range(200)]]
    seeds = [-5, 0, 1, 3, 7, 100, 101, 250, *[draw.randint(1, 1000) for _ in range(100)]]
    by_offer = spark.createDataFrame([(i, x) for i, x in enumerate(impacts)], "i int, x double")
    found = {r.i: r.level for r in by_offer.select("i", C.first_offer_level(F.col("x"), bound).alias("level")).collect()}
    for i, impact in enumerate(impacts):
        passing = [d for d in LEVELS if impact * d >= bound]
        assert (found[i] == passing[0]) if passing else (found[i] is None or found[i] >= 400), impact
    by_seed = spark.createDataFrame([(i, x) for i, x in enumerate(seeds)], "i int, x bigint")
    found = {r.i: r.level for r in by_seed.select("i", C.first_shopper_level(F.col("x"), bound).alias("level")).collect()}
    for i, seed in enumerate(seeds):
        passing = [d for d in LEVELS if seed * d / 10 > bound]
        assert (found[i] == passing[0]) if passing else (found[i] is None or found[i] >= 400), seed


def test_rules_that_would_close_a_gate_as_demand_rises_are_refused():
    for wrong in ({"threshold": -1.0}, {"min_score": -0.1}):
        with pytest.raises(ValueError):
            C.CampaignRules(**wrong)


@pytest.mark.parametrize("parts,blocks", [(1, 1), (3, 1), (1, 4), (5, 7)])
def test_split_join_is_an_inner_join(spark, parts, blocks):
    left = [(f"c{i % 60}", i % 3) for i in range(100)] + [("c0", None)]
    right = [(i, i % 4) for i in range(50)] + [(9, None)]
    joined = split_join(spark.createDataFrame(left, "c string, k int"), "c", parts, spark.createDataFrame(right, "t int, k int"), "t", blocks, ["k"])
    want = Counter((k, c, t) for c, k in left for t, other in right if k is not None and k == other)
    assert Counter((r.k, r.c, r.t) for r in joined.collect()) == want


def test_sales_do_not_depend_on_the_splits(spark, monkeypatch):
    data = scale_dir("sf0.001")
    jobs = (campaign_jobs.campaign_sales, campaign_jobs.campaign_sales_asof)
    whole = [Counter(map(tuple, job(spark, data).collect())) for job in jobs]
    monkeypatch.setattr(C, "SHOPPERS_PER_PART", 150)
    monkeypatch.setattr(C, "TICKS_PER_BLOCK", 900)
    assert [Counter(map(tuple, job(spark, data).collect())) for job in jobs] == whole


def test_no_task_gets_all_rows_of_a_level(spark, monkeypatch):
    monkeypatch.setattr(C, "SHOPPERS_PER_PART", 100)
    monkeypatch.setattr(C, "TICKS_PER_BLOCK", 100)
    ticks = spark.range(1000).select(F.col("id").alias("tick_id"), F.lit(datetime(2025, 5, 1)).alias("tick_ts"), F.lit(10).cast("bigint").alias("day_value"))
    shoppers = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"), F.lit(150).cast("bigint").alias("seed"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs = C.eligible_pairs(shoppers, ticks, 100.0)
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 1_000_000 and max(sizes) < 400_000


def test_filters_neither_parse_bodies_nor_build_offers_again(spark):
    plan = campaign_jobs.as_of_sales(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and plan.count("array_contains") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and ("parseJson" in line or "array_contains" in line)]


def test_shoppers_meet_only_ticks_at_which_the_default_impact_sells(spark):
    ticks = spark.createDataFrame([(i, i) for i in range(1, 11)], "tick_id bigint, day_value bigint")
    shoppers = spark.createDataFrame([("a", 150), ("b", 600), ("c", 90), ("d", None)], "customer_id string, seed bigint")
    levels = lambda opens: sorted((r.customer_id, r.day_value) for r in C.shopper_levels(shoppers, ticks, 100.0, opens).collect())
    assert levels(F.lit(9)) == [("a", 9), ("a", 10), ("b", 9), ("b", 10)]
    assert levels(F.lit(3)) == [("a", d) for d in range(7, 11)] + [("b", d) for d in range(3, 11)]
    assert levels(C.first_offer_level(F.lit(0.0), 0.1)) == []
