"""Loads of the raw layer that arrive in parts, or that must be refused."""

from datetime import datetime

import pytest

from vitrine.plans import raw_layer_jobs as R
from vitrine.session import run_path
from vitrine.streaming.order_stream import LANDING_SCHEMA


def _tag(spark):
    return run_path(spark, "t").rsplit("-", 1)[1]


def test_restatements_logged_load_by_load_equal_one_run(spark):
    one, two = datetime(2025, 5, 1, 9), datetime(2025, 5, 2, 9)
    loads = [
        [("1", "c", "00", 10.0, 1, one, "2025-05-01"), ("2", "c", "00", 5.0, 1, one, "2025-05-01")],
        [("1", "c", "00", 10.0, 3, two, "2025-05-02")],      # moves to the next day
        [("2", "c", "00", 5.0, 1, one, "2025-05-03")],       # replaced by an equal line
    ]
    step, whole = f"steps_{_tag(spark)}", f"whole_{_tag(spark)}"
    landed = []
    for name in (step, whole):
        spark.sql(f"CREATE DATABASE {name}")
    for rows in loads:
        landed += rows
        log = R.log_restatements(spark, spark.createDataFrame(landed, LANDING_SCHEMA), step)
    at_once = R.log_restatements(spark, spark.createDataFrame(landed, LANDING_SCHEMA), whole)
    want = {
        ("2025-05-01", "2025-05-01", 0, 2, 0.0, 15.0), ("2025-05-02", "2025-05-01", 2, 1, 15.0, 5.0),
        ("2025-05-02", "2025-05-02", 0, 1, 0.0, 30.0), ("2025-05-03", "2025-05-01", 1, 1, 5.0, 5.0),
    }
    assert {tuple(r) for r in log.collect()} == {tuple(r) for r in at_once.collect()} == want
    days = {tuple(r) for r in spark.table(f"{step}.revenue_by_day").collect()}
    assert days == {("2025-05-01", 1, 5.0), ("2025-05-02", 1, 30.0)}


def test_strict_load_can_stop_at_the_first_refused_batch(spark):
    root, tag = run_path(spark, "strict"), _tag(spark)
    bodies = [(0, 1, b"[]"), (1, 2, b"[]"), (1, 3, b"[1"), (2, 4, b"5")]  # the third is cut short on purpose
    rows = [(datetime(2025, 5, 1, 9, minute), seq, body) for minute, seq, body in bodies]
    spark.createDataFrame(rows, "publish_ts timestamp, seq bigint, payload binary").write.parquet(f"{root}/model_messages.parquet")
    with pytest.raises(R.BatchRefused, match="message 3 "):
        R.strict_model_load(spark, root, stop=True, namespace_of=lambda name: f"{name}_stop_{tag}")
    assert [r.seq for r in spark.table(f"raw_data_stop_{tag}.model_messages").collect()] == [1]
    R.strict_model_load(spark, root, namespace_of=lambda name: f"{name}_all_{tag}")
    assert {r.seq for r in spark.table(f"raw_data_all_{tag}.model_messages").collect()} == {1, 4}


def test_rows_without_a_load_date_are_stored_once(spark):
    database = f"dates_{_tag(spark)}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE TABLE {database}.items (id string) USING parquet")
    first = spark.createDataFrame([("a", None), ("b", "2025-05-01")], "id string, dt_refe_crga string")
    R.load_new_dates(spark, first, database, "items")
    R.load_new_dates(spark, first.union(spark.createDataFrame([("c", "2025-05-02")], first.schema)), database, "items")
    assert sorted(r.id for r in spark.table(f"{database}.items").collect()) == ["a", "b", "c"]
    assert {(r.load_date, r.n_loaded) for r in spark.table(f"{database}.load_log").collect()} == {(None, 1), ("2025-05-01", 1), ("2025-05-02", 1)}
