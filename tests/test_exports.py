"""CSV exports that replace earlier ones, and a sales budget that cannot be met."""

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from vitrine.plans import campaign_jobs
from vitrine.session import run_path

SCHEMA = "product_id string, product_name string, product_price double"


def test_a_budget_that_no_threshold_meets_is_an_error(spark):
    data, root = scale_dir("sf0.001"), run_path(spark, "budget")
    for name in ("demand_ticks", "product_catalog", "model_messages", "shoppers"):
        table = spark.read.parquet(f"{data}/{name}.parquet")
        if name == "shoppers":
            table = table.withColumn("seed", F.lit(1_000_000).cast("bigint"))  # made up: passes every threshold
        table.write.parquet(f"{root}/{name}.parquet")
    assert campaign_jobs.threshold_for_sales_budget(spark, data, budget=0).first().n_sales == 0
    with pytest.raises(Exception, match="no threshold"):
        campaign_jobs.threshold_for_sales_budget(spark, root, budget=0).collect()
