"""Published sales and the live campaign, on messages and ticks made up for the tests."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from vitrine.operators import campaign as C
from vitrine.session import run_path
from vitrine.streaming import live_campaign, model_stream, sinks

START = datetime(2025, 5, 1, 9)
INPUT = "publish_ts timestamp, seq bigint, payload binary, tick_id bigint, tick_ts timestamp, day_value bigint"


def values(spark, target):
    return Counter(bytes(r.value).decode() for r in sinks.published(spark, target).collect())


@pytest.mark.parametrize("file_format", ["parquet", "text", "json"])
def test_a_batch_is_published_once_wherever_the_job_stops(spark, file_format):
    def batch(*texts):
        return spark.createDataFrame([(t.encode(),) for t in texts], "value binary")

    target = sinks.Target(file_format, run_path(spark, f"publish_{file_format}"))
    assert values(spark, target) == Counter()
    assert sinks.publish(batch('{"a":1}', '{"a":1}', '{"b":"é"}'), target, 0)
    assert not sinks.publish(batch("other"), target, 0)  # stopped after publishing, before the checkpoint
    halfway = sinks.batch_path(target.path, 1)
    batch("half of a batch").selectExpr("decode(value, 'UTF-8') AS value" if file_format == "text" else "value").write.format(file_format).save(halfway)
    assert values(spark, target) == Counter({'{"a":1}': 2, '{"b":"é"}': 1})  # files without a marker do not count
    assert sinks.publish(batch("x", "y"), target, 1)
    assert sinks.publish(batch(), target, 2)
    assert values(spark, target) == Counter({'{"a":1}': 2, '{"b":"é"}': 1, "x": 1, "y": 1})
    assert {r.batch_id: r.n_messages for r in sinks.committed_batches(spark, target).collect()} == {0: 3, 1: 2, 2: 0}


def model(minute, seq, impact):
    body = f'[["a",{",".join([str(impact)] * 10)}]]'
    return (START + timedelta(minutes=minute), seq, bytearray(body.encode()), None, None, None)


def tick(tick_id, minute, level=10):
    return (None, None, None, tick_id, START + timedelta(minutes=minute), level)


MODELS = [model(0, 1, 0.2), model(0.5, 2, 0.4), model(3, 3, 0.6), model(2, 4, 0.9), model(7, 5, 0.8)]  # the fourth is late
TICKS = [tick(0, 0), tick(1, 1), tick(2, 3.5), tick(3, 5), tick(4, 6, level=1), tick(5, 7), tick(6, 30)]
CLOSING = [model(9999, 99, 0.1)]


@pytest.mark.parametrize(
    "batches",
    [
        [TICKS, MODELS[:2], MODELS[2:], CLOSING],
        [MODELS[:1] + TICKS[4:], MODELS[1:4], TICKS[:4], MODELS[4:], CLOSING],
    ],
    ids=["ticks first", "mixed"],
)
def test_ticks_wait_for_their_model_however_inputs_interleave(spark, batches):
    shoppers = spark.createDataFrame([("a", 150), ("b", 150), ("c", 5)], "customer_id string, seed bigint")
    catalog = spark.createDataFrame([("00", 100.0), ("50", 10.0)], "product_id string, product_price double")
    root = run_path(spark, "live_test")
    paths, target = live_campaign.LivePaths(root), sinks.Target("text", f"{root}/out")
    for i, rows in enumerate(batches):
        for _ in range(2 if i == 2 else 1):  # one batch runs again, as after a stop before its checkpoint
            live_campaign.process_batch(spark, spark.createDataFrame(rows, INPUT), i, shoppers, catalog, paths, target, C.CampaignRules())
    report = {r.tick_id: r for r in live_campaign.tick_report(spark, paths).collect()}
    assert {t: (r.release_seq, r.model_seq) for t, r in report.items()} == {
        0: (1, None), 1: (3, 2), 2: (5, 2), 3: (5, 3), 4: (5, 3), 5: (5, 3), 6: (99, 5)
    }
    # At level 10 both customers are offered both products; at level 1 nobody passes the gate.
    assert {t: r.n_sales for t, r in report.items()} == {0: 4, 1: 4, 2: 4, 3: 4, 4: 0, 5: 4, 6: 4}
    default = 99.5 + 2 * 9.95
    impacts = {0: 0.01, 1: 0.4, 2: 0.4, 3: 0.6, 5: 0.6, 6: 0.8}
    for t, impact in impacts.items():
        assert report[t].sum_price == pytest.approx(default + 100 * (1 - impact / 2))
    sent = C.decode_sale_messages(sinks.published(spark, target)).collect()
    assert len(sent) == 24 and sum(r.product_price for r in sent) == pytest.approx(sum(r.sum_price for r in report.values()))


def test_text_messages_are_compressed_unless_the_target_says_otherwise(spark):
    sales = spark.createDataFrame([('{"a":1}'.encode(),)] * 20_000, "value binary")
    size = {}
    for compression in (None, "none"):
        target = sinks.Target("text", run_path(spark, "publish_size"), {"compression": compression} if compression else {})
        assert sinks.publish(sales, target, 0) and values(spark, target) == Counter({'{"a":1}': 20_000})
        folder = sinks.batch_path(target.path, 0).removeprefix("file:")
        size[compression] = sum(file.stat().st_size for file in Path(folder).glob("part-*"))
    assert size[None] * 10 < size["none"]


def test_bodies_are_kept_for_snapshots_and_open_windows_only(spark):
    paths = live_campaign.LivePaths(run_path(spark, "live_bodies")).model
    for i, rows in enumerate((MODELS[:2], MODELS[2:], CLOSING)):
        model_stream.process_batch(spark, spark.createDataFrame(rows, INPUT).select("publish_ts", "seq", "payload"), i, paths)
    kept = spark.read.parquet(paths.batches)
    assert {r.kind for r in kept.filter("payload is not null").collect()} == {model_stream.SNAPSHOT, model_stream.OPEN}
    bodies = {r.seq: bytes(r.payload) for r in model_stream.snapshot_table(spark, paths).collect()}
    assert bodies == {m[1]: bytes(m[2]) for m in MODELS if m[1] in (2, 3, 5)}
