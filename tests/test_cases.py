"""Hand-derived cases for scoring, decoding, windows, loads and CSV."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vitrine.operators import campaign as C
from vitrine.operators import loads as L
from vitrine.operators import model as M
from vitrine.operators import orders as O
from vitrine.plans.load_jobs import reload_order_dates
from vitrine.plans.model_jobs import late_messages

TICK = "tick_id bigint, tick_ts timestamp, day_value bigint"
SHOPPER = "customer_id string, customer_name string, customer_email string, created_at timestamp, seed bigint"
CATALOG = "product_id string, product_name string, product_price double"
IMPACT = "customer_id string, product_id string, impact double"


def _score(spark, seed, day, threshold, impact):
    ticks = spark.createDataFrame([(0, datetime(2025, 5, 1), day)], TICK)
    shoppers = spark.createDataFrame([("000001", "n", "", None, seed)], SHOPPER)
    catalog = spark.createDataFrame([("00", "p", 100.0)], CATALOG)
    rows = [] if impact is None else [("000001", "00", impact)]
    impacts = spark.createDataFrame(rows, IMPACT)
    rules = C.CampaignRules(threshold=threshold)
    return [r.product_price for r in C.fixed_model_sales(ticks, shoppers, catalog, impacts, rules).collect()]


@pytest.mark.parametrize(
    "seed,day,threshold,impact,expected",
    [
        (100, 10, 100, 0.2, []),        # the propensity gate is strict
        (101, 10, 100, 0.2, [90.0]),
        (50, 10, 50, 0.2, []),
        (51, 10, 50, None, [99.5]),     # the default impact passes on day 10
        (100, 9, 50, None, []),
        (100, 5, 40, 0.02, [99.0]),     # the impact gate is inclusive
        (100, 10, 50, 0.0, []),         # an explicit zero is not "absent"
        (100, 10, 50, -0.5, []),
        (100, 10, 50, 2.0, [0.0]),
        (100, 10, 50, 3.0, [-50.0]),    # no clamping
        (None, 10, 0, 0.5, []),         # no propensity, no sale
    ],
)
def test_scoring_rules(spark, seed, day, threshold, impact, expected):
    assert _score(spark, seed, day, threshold, impact) == pytest.approx(expected)


def test_repeated_shopper_rows_each_score(spark):
    ticks = spark.createDataFrame([(0, datetime(2025, 5, 1), 10)], TICK)
    shoppers = spark.createDataFrame([("000001", "n", "", None, 150), ("000001", "n", "", None, 150)], SHOPPER)
    catalog = spark.createDataFrame([("00", "p", 100.0), ("01", "q", 50.0)], CATALOG)
    impacts = spark.createDataFrame([], IMPACT)
    sales = C.fixed_model_sales(ticks, shoppers, catalog, impacts, C.CampaignRules())
    assert sales.count() == 4
    assert {r.order_quantity for r in sales.collect()} <= {1, 2, 3}


MSG = "publish_ts timestamp, seq bigint, payload binary"


def _msgs(spark, rows):
    return spark.createDataFrame([(datetime(2025, 5, 1, 9, 0, s), q, p) for s, q, p in rows], MSG)


def _row(cid, n, start=0.0):
    return "[" + ",".join([f'"{cid}"'] + [str(start + i / 100) for i in range(n)]) + "]"


def test_decoding_cases(spark):
    payloads = [
        (0, 0, f"[{_row('a', 10)}]".encode()),                    # full row
        (1, 1, f"[{_row('a', 12)}]".encode()),                    # extra items ignored
        (2, 2, f"[{_row('a', 9)}]".encode()),                     # short row: empty model
        (3, 3, f"[{_row('a', 10)},{_row('a', 10, 0.5)}]".encode()),  # last full row wins
        (4, 4, f"[{_row('a', 10, 0.5)},{_row('a', 9)}]".encode()),   # a short row never overrides
        (5, 5, b'{"k": 1}'),
        (6, 6, b"5"),
        (7, 7, b"null"),
        (8, 8, b"[]"),
        (9, 9, b'[["a", 0.1'),                                     # truncated
        (10, 10, b"\xff\xfe[]"),                                    # not UTF-8 (made up for the test)
        (11, 11, b""),
        (12, 12, f"[{_row('a', 10)}, 3]".encode()),               # a bare number is skipped
        (13, 13, b'[[7, null, "0.25", "x", 1, 1, 1, 1, 1, 1, 1]]'),   # numeric id, null and text impacts
        (14, 14, f"[{_row('a', 10)}]".encode()),
        (14, 14, f"[{_row('a', 10)}]".encode()),                  # a redelivered copy
    ]
    msgs = _msgs(spark, payloads)
    summary = {r.seq: r for r in M.decode_summary(msgs).collect()}
    assert len(summary) == 15
    assert [summary[s].status for s in (5, 6, 7)] == ["not_array"] * 3
    assert [summary[s].status for s in (9, 10, 11)] == ["rejected"] * 3
    assert (summary[8].status, summary[8].n_rows, summary[8].n_full_rows) == ("array", 0, 0)
    assert (summary[12].n_rows, summary[12].n_full_rows, summary[12].n_customers) == (2, 1, 1)
    reasons = {r.seq: r.reason for r in M.message_rejects(msgs).collect()}
    assert reasons == {9: "bad_json", 10: "bad_utf8", 11: "empty"}
    impacts = {}
    for r in M.model_impacts(msgs).collect():
        impacts.setdefault(r.seq, {})[(r.customer_id, r.product_id)] = r.impact
    assert len(impacts[0]) == 10 and len(impacts[1]) == 10
    assert 2 not in impacts
    assert impacts[3][("a", "00")] == pytest.approx(0.5)
    assert impacts[4][("a", "00")] == pytest.approx(0.5)
    assert impacts[13] == {("7", "01"): 0.25, **{("7", f"{j:02d}"): 1.0 for j in range(3, 10)}}
    keys = {r.model_key for r in M.model_map(msgs).filter("seq = 0").collect()}
    assert keys == {f"product_{j:02d}" for j in range(10)}


def test_window_winners_and_as_of(spark):
    # Windows 09:00 -> B, 09:01 -> C, 09:03 -> E (beats D on seq); L is late in a stream.

    def at(minute, second):
        return datetime(2025, 5, 1, 9, minute, second)

    rows = [
        (at(0, 10), 1, b"[]"), (at(0, 50), 2, b"[]"), (at(1, 0), 3, b"[]"), (at(3, 30), 4, b"[]"),
        (at(0, 55), 5, b"[]"), (at(3, 30), 6, b"[]"), (at(5, 0), 7, b"[]"),
    ]
    msgs = spark.createDataFrame(rows, MSG)
    late = {r.seq for r in late_messages(msgs).collect()}
    assert late == {5}
    snaps = {r.window_start.minute: r.seq for r in M.snapshots(msgs).collect()}
    assert snaps == {0: 5, 1: 3, 3: 6, 5: 7}
    on_time = msgs.filter(F.col("seq") != 5)
    validity = M.snapshot_validity(M.snapshots(on_time))
    ticks = spark.createDataFrame(
        [(0, at(0, 59), 1), (1, at(1, 0), 1), (2, at(3, 0), 1), (3, at(4, 0), 1)], TICK
    )
    seen = {r.tick_id: r.seq for r in M.model_as_of(ticks, validity).collect()}
    assert seen == {0: None, 1: 2, 2: 3, 3: 6}


def test_current_lines_merge_in_any_order(spark):
    schema = "order_id string, customer_id string, product_id string, product_price double, order_quantity bigint, order_date timestamp, dt_refe_crga string"
    t = datetime(2025, 5, 1, 9)
    lines = spark.createDataFrame(
        [
            ("1", "c", "00", 10.0, 1, t, "2025-05-01"),
            ("1", "c", "00", 10.0, 1, t, "2025-05-01"),   # exact repeat
            ("1", "c", "00", 10.0, 3, t, "2025-05-03"),   # later correction wins
            ("1", "c", "01", 5.0, 2, t, ""),              # empty load date is oldest
            ("1", "c", "01", 4.0, 2, t, "2025-05-02"),
            ("2", "d", "00", 10.0, None, t, "2025-05-02"),  # incomplete: ignored
        ],
        schema,
    )
    current = {(r.order_id, r.product_id): (r.order_quantity, r.product_price, r.load_date)
               for r in O.current_order_lines(lines).collect()}
    assert current == {("1", "00"): (3, 10.0, "2025-05-03"), ("1", "01"): (2, 4.0, "2025-05-02")}
    # Merging load dates one at a time, in reverse, gives the same table.
    merged = None
    for day in ["2025-05-03", "2025-05-02", "2025-05-01", ""]:
        batch = O.complete_lines(lines.filter(F.col("dt_refe_crga") == day))
        merged = batch if merged is None else merged.unionByName(batch)
        merged = O.pick_current(merged)
    assert {(r.order_id, r.product_id): (r.order_quantity, r.product_price, r.load_date) for r in merged.collect()} == current


def test_load_date_filter_matches_exact_text(spark):
    rows = spark.createDataFrame([("2025-05-01",), ("",), ("2025-05-01 ",)], "dt_refe_crga string")
    assert L.select_load_date(rows, "2025-05-01T09:00:00Z").count() == 1


def test_latest_model_skips_a_newest_minute_without_decodable_messages(spark):
    rows = [
        (datetime(2025, 5, 1, 9, 0, 10), 1, b'[["a",1,1,1,1,1,1,1,1,1,1]]'),
        (datetime(2025, 5, 1, 9, 0, 20), 2, b'[["b",1,1,1,1,1,1,1,1,1,1]]'),
        (datetime(2025, 5, 1, 9, 5, 0), 3, b'[["c",1'),     # truncated, made up for the test
        (datetime(2025, 5, 1, 9, 5, 30), 4, b""),
    ]
    msgs = spark.createDataFrame(rows, MSG)
    latest = M.latest_snapshot(msgs).collect()
    assert [(r.window_start, r.seq) for r in latest] == [(datetime(2025, 5, 1, 9, 0), 2)]
    assert {r.customer_id for r in M.latest_snapshot_impacts(msgs).collect()} == {"b"}
    newest_ok = msgs.union(spark.createDataFrame([(datetime(2025, 5, 1, 9, 5, 40), 5, b"[]")], MSG))
    assert [(r.window_start, r.seq) for r in M.latest_snapshot(newest_ok).collect()] == [(datetime(2025, 5, 1, 9, 5), 5)]


@pytest.mark.parametrize(
    "body,status,reason",
    [
        ("[] x", "rejected", "bad_json"),
        ("[][1]", "rejected", "bad_json"),
        ("1,2", "rejected", "bad_json"),
        ('{"a":1,"a":2}', "not_array", None),
        (" [] ", "array", None),
        ("null", "not_array", None),
    ],
)
def test_a_message_is_exactly_one_json_value(spark, body, status, reason):
    rows = spark.createDataFrame([(datetime(2025, 5, 1), 1, bytearray(body.encode()))], "publish_ts timestamp, seq bigint, payload binary")
    row = M.classify_messages(rows).select("reason", F.col("elements").isNotNull().alias("array")).first()
    assert row.reason == reason
    assert row.array == (status == "array")


def test_strict_repricing_fails_when_only_counted(spark):
    lines = spark.createDataFrame([("1", "97", 5.0)], "order_id string, product_id string, product_price double")
    catalog = spark.createDataFrame([("00", "p", 100.0)], CATALOG)
    assert O.reprice_landing_lines(lines, catalog).count() == 1
    with pytest.raises(Exception, match="unknown product id: 97"):
        O.reprice_landing_lines(lines, catalog, strict=True).count()


def test_reloading_a_date_without_valid_lines_empties_that_date_only(spark):
    columns = ", ".join(["order_id string", "customer_id string", "product_id string", "product_price double", "order_quantity bigint", "order_date timestamp", "dt_refe_crga string"])
    day = datetime(2025, 5, 1)
    good = [("1", "1", "00", 5.0, 1, day, "2025-05-01"), ("2", "1", "00", 5.0, 1, day, "2025-05-02")]
    bad = [("1", None, "00", 5.0, 1, day, "2025-05-01")]
    spark.sql("CREATE DATABASE IF NOT EXISTS reload_case")
    dates = ["2025-05-01", "2025-05-02"]
    reload_order_dates(spark, spark.createDataFrame(good, columns), "reload_case", "orders", dates)
    reload_order_dates(spark, spark.createDataFrame(bad, columns), "reload_case", "orders", dates[:1])
    assert [r.order_id for r in spark.table("reload_case.orders").collect()] == ["2"]


def test_latest_snapshot_in_the_hour_that_a_clock_change_repeats(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        newest = "timestamp_micros(1762065000000000)"  # 06:30 UTC, the second 01:30 in New York
        rows = spark.sql(f"SELECT {newest} AS publish_ts, 7L AS seq, encode('[]', 'UTF-8') AS payload")
        assert [r.seq for r in M.latest_snapshot(rows).select("seq").collect()] == [7]
    finally:
        monkeypatch.undo()
        time.tzset()
