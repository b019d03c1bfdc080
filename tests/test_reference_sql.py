"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from tests.support import assert_same_rows, scale_dir
from vitrine.plans import (
    campaign_jobs,
)


PRICED = [
    (campaign_jobs, "campaign_sales", "CAMPAIGN_SALES_PRICED_SQL"),
    (campaign_jobs, "campaign_sales_asof", "CAMPAIGN_SALES_ASOF_PRICED_SQL"),
    (campaign_jobs, "encode_sales", "ENCODE_SALES_PRICED_SQL"),
]


@pytest.mark.parametrize("module,name,sql", PRICED, ids=[n for _, n, _ in PRICED])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_match_reference_sql_apart_from_drawn_quantities(spark, module, name, sql, scale):
    data_dir = scale_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    if not os.path.isdir(data_dir):
        data_dir = scale_dir("odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no dirty copy of the tables")
    sales = getattr(module, name)(spark, data_dir)
    assert sales.filter("order_quantity < 1 or order_quantity > 3 or order_quantity is null").count() == 0
    assert_same_rows(sales.drop("order_quantity"), data_dir, getattr(module, sql))
