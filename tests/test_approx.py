"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporia.plans import approx
from emporia.plans.facts import deliveries, delivered_order_sales
from emporia.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_monthly_distinct_estimates(spark, tables):
    src = data_dir(tables)
    exact = (
        delivered_order_sales(load_tables(spark, src))
        .groupBy("order_month")
        .agg(F.countDistinct("customer_unique_id").alias("p"), F.countDistinct("order_id").alias("o"))
    )
    got = approx.approx_monthly_customers(spark, src).join(exact, "order_month", "full").collect()
    for r in got:
        for est, true in ((r.approx_customers, r.p), (r.approx_orders, r.o)):
            assert est is not None and true is not None
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_delivery_quantiles_within_rank_error(spark, tables):
    src = data_dir(tables)
    days = sorted(r.delivery_days for r in deliveries(load_tables(spark, src)).select("delivery_days").collect())
    n = len(days)
    for r in approx.approx_delivery_quantiles(spark, src).collect():
        assert r.exact_count == n
        assert r.value_days in days
        lo = sum(1 for d in days if d < r.value_days)
        hi = sum(1 for d in days if d <= r.value_days)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
