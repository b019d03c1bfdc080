"""Models published in several messages: sizes, completeness, and what the learned one predicts."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.operators import model as model_ops
from vitrine.operators import model_parts
from vitrine.plans import learning_jobs

IMPACTS = "customer_id string, product_id string, impact double"
MESSAGE = "publish_ts timestamp, seq bigint, payload binary"
DAY = datetime(2025, 5, 1)


def bodies(spark, impacts, model, max_bytes):
    made = model_parts.model_bodies(spark.createDataFrame(impacts, IMPACTS), model, max_bytes)
    return [bytes(r.payload) for r in made.orderBy("part").collect()]


def model_of(spark, payloads):
    rows = [(DAY, seq, bytearray(body)) for seq, body in enumerate(payloads)]
    found = model_parts.latest_complete_model(spark.createDataFrame(rows, MESSAGE)).collect()
    return {(r.customer_id, r.product_id): r.impact for r in found if r.impact}


def test_a_model_takes_effect_only_as_a_whole(spark):
    old, new = [("old", "03", 0.5)], [(f'c"{i}', f"{i % 10:02d}", 0.25) for i in range(50)]
    plain = bodies(spark, old, "m1", 1000)
    assert len(plain) == 1 and json.loads(plain[0]) == [["old", 0, 0, 0, 0.5, 0, 0, 0, 0, 0, 0]]
    parts = bodies(spark, new, "m2", 600)
    assert len(parts) > 3 and all(len(p) <= 600 for p in parts)
    assert sum(len(json.loads(p)["rows"]) for p in parts) == 50
    whole = {(c, p): x for c, p, x in new}
    assert model_of(spark, plain + parts) == whole
    assert model_of(spark, plain + parts[::-1] + parts[:2]) == whole  # any order, and two parts delivered again
    assert model_of(spark, plain + parts[:-1] + parts[:1]) == {("old", "03"): 0.5}  # one part is missing
    assert model_of(spark, parts[1:]) == {}
    with pytest.raises(ValueError):
        bodies(spark, new, "m2", 150)


def test_the_published_model_predicts_later_purchases(spark, tmp_path):
    data = scale_dir("sf0.01")
    model = learning_jobs.publish_learned_model(spark, data, max_bytes=20_000, target=f"{tmp_path}/model").toPandas()
    sizes = [len(r.payload) for r in spark.read.parquet(f"{tmp_path}/model").collect()]
    assert len(sizes) > 1 and max(sizes) <= 20_000 and model.part.max() == len(sizes)
    assert model.impact.between(0, 1).all() and not model.duplicated(["customer_id", "product_id"]).any()
    past = spark.read.parquet(f"{data}/past_orders.parquet")
    before = past.filter(F.col("order_date") < datetime(2025, 4, 1)).select("customer_id", "product_id").distinct().toPandas()
    after = past.filter(F.col("order_date") >= datetime(2025, 4, 1)).select("customer_id", "product_id").distinct().toPandas()
    model["buyers"] = model.product_id.map(before.product_id.value_counts()).fillna(0)
    rates = []
    for score in ("impact", "buyers"):
        top = model.sort_values(["customer_id", score, "product_id"], ascending=[True, False, True]).groupby("customer_id").head(3)
        rates.append(len(after.merge(top, on=["customer_id", "product_id"])) / len(after.merge(model, on=["customer_id", "product_id"])))
    assert rates[0] >= 1.2 * rates[1]


def test_snapshots_take_models_in_parts(spark):
    """Each minute's model in force, where a larger one arrives over two minutes."""
    old, new = [("old", "03", 0.5)], [(f"c{i}", f"{i % 10:02d}", 0.25) for i in range(50)]
    plain, parts = bodies(spark, old, "m1", 1000), bodies(spark, new, "m2", 600)
    at = lambda minute, second: datetime(2025, 5, 1, 9, minute, second)
    early = [(at(0, 5), 1, plain[0]), *[(at(0, 10 + i), 2 + i, p) for i, p in enumerate(parts[:-1])]]
    late = [(at(1, 30), 90, parts[-1]), (at(1, 30), 90, parts[-1]), (at(1, 20), 80, plain[0]), (at(1, 40), 95, parts[0])]
    table = lambda rows: spark.createDataFrame([(t, s, bytearray(b)) for t, s, b in rows], MESSAGE)
    held = lambda rows: {(r.customer_id, r.product_id): r.impact for r in rows.collect() if r.impact}
    whole = {(c, p): x for c, p, x in new}

    assert held(model_ops.latest_snapshot_impacts(table(early))) == {("old", "03"): 0.5}
    assert held(model_ops.latest_snapshot_impacts(table(early + late))) == whole
    snaps = model_ops.snapshots(table(early + late), with_payload=True).cache()
    assert snaps.count() == 1 + len(parts)
    assert [(r.window_start.minute, r.seq) for r in model_ops.snapshot_validity(snaps).orderBy("window_start").collect()] == [(0, 1), (1, 90)]
    impacts = model_ops.snapshot_impacts(snaps, scan=snaps)
    assert held(impacts.filter("seq = 90")) == whole and held(impacts.filter("seq = 1")) == {("old", "03"): 0.5}
    beat = table([*early, *late, (at(2, 0), 99, b'{"part": 1}')])  # no part of a model: it empties the model in force
    assert held(model_ops.latest_snapshot_impacts(beat)) == {}
