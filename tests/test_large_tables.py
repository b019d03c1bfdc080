"""Plans whose memory must not grow with the tables, on small rows built here."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.functions import messages
from vitrine.operators import campaign as C
from vitrine.operators import model as M
from vitrine.operators import orders as O
from vitrine.operators import partitioning
from vitrine.plans import learning_jobs, load_jobs
from vitrine.session import run_path
from vitrine.streaming import campaign_stream, order_stream, sinks

DAY = datetime(2025, 5, 1)


def test_impact_changes_never_gather_the_impacts(spark):
    starts = [DAY + timedelta(minutes=i) for i in range(4)]
    snaps = spark.createDataFrame([(s,) for s in starts], "window_start timestamp")
    impacts = spark.createDataFrame(
        [(starts[0], "c", "00", 0.5), (starts[2], "c", "00", 0.5), (starts[3], "c", "00", 0.7)],
        "window_start timestamp, customer_id string, product_id string, impact double",
    )
    changes = M.customer_impact_changes(snaps, impacts)
    rows = {(r.window_start, r.prev_impact, r.impact) for r in changes.collect()}
    assert rows == {(starts[0], None, 0.5), (starts[1], 0.5, None), (starts[2], None, 0.5), (starts[3], 0.5, 0.7)}
    # However small the planner takes the impacts for, the list of snapshots is what goes to all tasks.
    plan = M.customer_impact_changes(snaps, impacts)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def landing_of(spark, n):
    rows = [(str(i), "c", "00", 1.0, 1, DAY, "2025-05-01") for i in range(n)]
    return spark.createDataFrame(rows, order_stream.LANDING_SCHEMA)


def test_large_landing_tables_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    current = O.current_order_lines(landing_of(spark, 400))
    assert current.rdd.getNumPartitions() == 40 and current.count() == 400


def test_a_large_batch_of_landing_lines_is_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    root = run_path(spark, "large_batch")
    order_stream.new_lines(spark, landing_of(spark, 400), 0, root)
    again = order_stream.new_lines(spark, landing_of(spark, 500), 1, root)
    assert again.count() == 100
    first = sinks.read_sink(spark, root, order_stream.LANDING_SCHEMA, only=0)
    assert first.select(F.input_file_name()).distinct().count() > 30


def test_baskets_are_built_where_the_current_lines_are(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    baskets = O.current_order_lines(landing_of(spark, 400)).groupBy("order_id").agg(F.collect_list("product_id"))
    assert baskets.rdd.getNumPartitions() == 40


def test_all_tables_behind_the_purchases_are_counted(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    landing = landing_of(spark, 200)
    purchases = partitioning.by_key(landing.union(landing), "order_id", "product_id", sources=[landing, landing])
    assert purchases.rdd.getNumPartitions() == 40


def test_a_task_writes_one_part_of_the_current_orders(spark):
    lines = O.current_order_lines(landing_of(spark, 400))
    places = load_jobs._dealt(lines, 16).select("key_part", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == 16 and len({place.task for place in places}) == 16


def test_holdout_steps_read_the_units_and_not_the_order_lines(spark):
    found = learning_jobs.holdout_lift(spark, scale_dir("sf0.001"))
    assert found.inputFiles() and all("holdout_units" in file for file in found.inputFiles())


def test_landing_quality_shuffles_the_lines_once(spark):
    catalog = spark.createDataFrame([("00", 1.0)], "product_id string, product_price double")
    plan = O.landing_quality_report(landing_of(spark, 40), catalog)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_only_pair_counts_leave_the_tasks_that_build_baskets(spark):
    lines = [(order, "c", product, 1.0, 1, DAY, "2025-05-01") for order, basket in (("1", "ab"), ("2", "abc"), ("3", "a")) for product in basket]
    pairs = O.product_pair_affinity(O.current_order_lines(spark.createDataFrame(lines, order_stream.LANDING_SCHEMA)))
    assert {(r.product_a, r.product_b): (r.n_both, r.confidence) for r in pairs.collect()} == {("a", "b"): (2, 2 / 3), ("a", "c"): (1, 1 / 3), ("b", "c"): (1, 1 / 2)}
    assert "Exchange hashpartitioning(basket" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_a_body_is_parsed_once(spark):
    bodies = spark.createDataFrame([(b"[1]",)], "payload binary")
    plan = bodies.select(F.inline(F.array(F.struct(messages.parse_body(F.col("payload")).alias("doc")))))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_each_file_of_a_dense_table_gets_a_task(spark):
    path = run_path(spark, "dense")
    spark.range(0, 2000, 1, 20).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read = partitioning.file_per_task(spark, path)
    assert read.count() == 2000 and read.rdd.getNumPartitions() > spark.read.parquet(path).rdd.getNumPartitions()
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_equal_sale_messages_are_parsed_once_and_all_come_back(spark, monkeypatch):
    monkeypatch.setattr(C, "COPIES_PER_BLOCK", 10)
    kinds = {("c", "00", 1.5, 2): 95, ("c", "00", 1.5, 3): 10, ('a "b"\\', "01", None, 1): 11, ("d", "02", -1e-7, 1): 1}
    rows = [sale for sale, copies in kinds.items() for _ in range(copies)]
    target = sinks.Target("parquet", run_path(spark, "equal_messages"))
    for batch_id in range(2):
        sinks.publish(C.encode_sale_messages(spark.createDataFrame(rows, C.SALE_MESSAGE_SCHEMA)), target, batch_id)
    sales = campaign_stream.published_sales(spark, target)
    assert Counter(map(tuple, sales.collect())) == {sale: 2 * copies for sale, copies in kinds.items()}
    # The parser stands above the count of equal texts, and the copies of one text come from several tasks.
    above, counted, _ = sales._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate [value")
    assert counted and "from_json" in above
    assert sales.filter("order_quantity = 2").select(F.spark_partition_id()).distinct().count() > 1
