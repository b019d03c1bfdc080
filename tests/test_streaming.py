"""Streaming jobs on small inputs built here, run in two parts on one checkpoint."""

import glob
import os
from datetime import datetime, timedelta


from vitrine.operators import model as M
from vitrine.plans.model_jobs import late_messages
from vitrine.session import run_path
from vitrine.streaming import model_stream, order_stream

MSG = "publish_ts timestamp, seq bigint, payload binary"


def _land(spark, rows, schema, folder, index):
    path = f"{folder}/part={index:04d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in glob.glob(f"{path}/*"):
        os.utime(f, (1_700_000_000 + index, 1_700_000_000 + index))


def _source(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_model_stream_matches_batch_rules_across_a_restart(spark):

    def at(minute, second):
        return datetime(2025, 5, 1, 9, minute, second)

    row = b'[["000001",0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]]'
    part1 = [(at(0, 10), 1, row), (at(0, 50), 2, b"[]"), (at(1, 0), 3, row), (at(3, 30), 4, row)]
    part2 = [(at(0, 55), 5, row), (at(3, 30), 6, b"[]"), (at(3, 30), 6, b"[]"),   # a redelivered copy
             (at(4, 0), 7, b"[1"),                                                 # truncated, made up
             (at(5, 0), 8, row)]
    sentinel = [(at(59, 0), 9, b"[]")]
    paths = model_stream.ModelStreamPaths(run_path(spark, "model_stream_test"))
    landing = f"{paths.root}/landing"
    _land(spark, part1[:2], MSG, landing, 0)
    _land(spark, part1[2:], MSG, landing, 1)
    _drain(model_stream.start_model_stream(_source(spark, landing, MSG), paths))
    first = {(r.window_start.minute, r.seq) for r in model_stream.snapshot_table(spark, paths).collect()}
    assert first == {(0, 2), (1, 3)}          # 09:03 is still open
    _land(spark, part2, MSG, landing, 2)
    _land(spark, sentinel, MSG, landing, 3)
    _drain(model_stream.start_model_stream(_source(spark, landing, MSG), paths))
    snaps = {(r.window_start.minute, r.seq) for r in model_stream.snapshot_table(spark, paths).collect()}
    assert snaps == {(0, 2), (1, 3), (3, 6), (5, 8)}
    assert {r.seq for r in model_stream.late_table(spark, paths).collect()} == {5}
    assert [(r.seq, r.reason) for r in model_stream.reject_table(spark, paths).collect()] == [(7, "bad_json")]
    every = spark.createDataFrame(part1 + part2 + sentinel, MSG)
    assert {r.seq for r in late_messages(every).collect()} == {5}
    assert {r.seq for r in M.message_rejects(every).collect()} == {7}


LINE = order_stream.LANDING_SCHEMA


def test_landing_dedup_passes_each_line_once(spark):
    root = run_path(spark, "dedup_test")
    t = datetime(2025, 5, 1, 9)
    a = ("1", "c", "00", 10.0, 1, t, "2025-05-01")
    b = ("1", None, "01", None, 2, t, "2025-05-01")
    _land(spark, [a, a, b], LINE, f"{root}/in", 0)
    _drain(order_stream.start_dedup_stream(_source(spark, f"{root}/in", LINE), f"{root}/out", f"{root}/ck"))
    _land(spark, [a, b, ("1", "c", "00", 10.0, 3, t, "2025-05-02")], LINE, f"{root}/in", 1)
    _drain(order_stream.start_dedup_stream(_source(spark, f"{root}/in", LINE), f"{root}/out", f"{root}/ck"))
    out = spark.read.schema(LINE).parquet(f"{root}/out")
    assert out.count() == 3 and out.distinct().count() == 3


def test_landing_dedup_keeps_no_growing_state_and_every_load_date(spark):
    root = run_path(spark, "dedup_state_test")
    lines = [("1", "c", "00", 10.0, 1, datetime(2025, 5, 1), day) for day in ("", None, "2025-05-01")]
    for step in range(2):  # the second part repeats the first
        _land(spark, lines, LINE, f"{root}/in", step)
        query = order_stream.start_dedup_stream(_source(spark, f"{root}/in", LINE), f"{root}/out", f"{root}/ck")
        _drain(query)
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    assert sorted(map(str, order_stream.passed_lines(spark, f"{root}/out").collect())) == sorted(map(str, spark.createDataFrame(lines, LINE).collect()))


def test_hourly_revenue_drops_late_hours_and_emits_each_hour_once(spark):
    root = run_path(spark, "revenue_test")
    d1 = datetime(2025, 5, 1, 10, 30)
    day1 = [("1", "c", "00", 10.0, 1, d1, "2025-05-01"), ("1", "c", "00", 10.0, 1, d1, "2025-05-01"),
            ("2", "c", "00", 5.0, 2, d1 + timedelta(hours=3), "2025-05-01")]
    # Day 2: the watermark is 13:30 - 1h = 12:30.  The 11:00 hour ends before it
    # (late); the 12:00 hour ends at 13:00, after it (counted).
    day2 = [("3", "c", "00", 1.0, 1, datetime(2025, 5, 1, 11, 10), "2025-05-02"),
            ("4", "c", "00", 2.0, 1, datetime(2025, 5, 1, 12, 10), "2025-05-02"),
            ("5", "c", "00", 3.0, 1, datetime(2025, 5, 2, 9, 0), "2025-05-02")]
    closing = [("9", None, None, None, None, datetime(2025, 5, 9), "2025-05-09"),    # made-up lines that close all hours
               ("9", None, None, None, None, datetime(2025, 5, 9), "2025-05-10")]
    _land(spark, day1, LINE, f"{root}/in", 0)
    _drain(order_stream.start_revenue_stream(_source(spark, f"{root}/in", LINE), f"{root}/job"))
    _land(spark, day2, LINE, f"{root}/in", 1)
    _land(spark, closing, LINE, f"{root}/in", 2)
    _drain(order_stream.start_revenue_stream(_source(spark, f"{root}/in", LINE), f"{root}/job"))
    hours = {(r.hour_start.hour, r.hour_start.day): (r.n_lines, r.units, r.revenue)
             for r in order_stream.closed_hours(spark, f"{root}/job").collect()}
    assert hours == {(10, 1): (1, 1, 10.0), (13, 1): (1, 2, 10.0), (12, 1): (1, 1, 2.0), (9, 2): (1, 1, 3.0)}


def test_hourly_revenue_does_not_depend_on_how_a_load_date_is_split(spark):
    early, late = datetime(2025, 5, 1, 8, 30), datetime(2025, 5, 1, 20, 0)
    first = [("1", "c", "00", 10.0, 1, late, "2025-05-01"), ("2", "c", "00", 5.0, 2, early, "2025-05-01")]
    again = [first[1], ("3", "c", "00", 1.0, 1, early, "2025-05-01")]     # a repeat, and a line of an hour far back
    closing = [("9", None, None, None, None, datetime(2025, 5, 9), day) for day in ("2025-05-09", "2025-05-10")]  # made up
    results = []
    for batches in ([first + again + closing], [first, again, closing], [first[:1], first[1:], again[:1], again[1:], closing[:1], closing[1:]]):
        root = run_path(spark, "split_dates")
        paths = order_stream.RevenuePaths(root)
        for i, rows in enumerate(batches):
            order_stream.process_revenue_batch(spark, spark.createDataFrame(rows, LINE), i, paths)
        results.append({(r.hour_start.hour, r.n_lines, r.units, r.revenue) for r in order_stream.closed_hours(spark, root).collect()})
    assert results == [{(8, 2, 3, 11.0), (20, 1, 1, 10.0)}] * 3
