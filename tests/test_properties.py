"""Laws that hold on any input: totals reconcile, shares add up, results do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporia.plans import cohorts, customers, marts, operations, products, sales
from emporia.sources.tables import Tables, load_tables
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
def test_consistency_checks_are_zero(spark, tables):
    src = data_dir(tables)
    assert sales.sales_consistency(spark, src).collect()[0].difference == 0
    assert operations.ops_consistency(spark, src).collect()[0].difference == 0
    assert all(r.is_equal for r in marts.kpi_reconciliation(spark, src).collect())
    total = sales.sales_kpi_summary(spark, src).collect()[0].total_revenue
    assert customers.cust_consistency(spark, src).collect()[0].total_revenue == total


@pytest.mark.parametrize("tables", SETS)
def test_segments_partition_the_persons(spark, tables):
    src = data_dir(tables)
    summary = customers.rfm_segment_summary(spark, src).collect()
    metrics = customers.rfm_metrics(spark, src).agg(F.count(F.lit(1)).alias("n"), F.sum("monetary").alias("m")).collect()[0]
    assert sum(r.customer_count for r in summary) == metrics.n
    assert sum(r.revenue for r in summary) == metrics.m
    assert abs(sum(r.customer_share_pct for r in summary) - Decimal(100)) <= Decimal("0.05")


@pytest.mark.parametrize("tables", SETS)
def test_rfm_score_laws(spark, tables):
    scores = customers.rfm_scores(spark, data_dir(tables)).collect()
    n = len(scores)
    for col in ("r_score", "m_score"):
        sizes = sorted((sum(1 for r in scores if getattr(r, col) == k) for k in range(1, 6)), reverse=True)
        assert sizes == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    by_r = {}
    for r in scores:
        by_r.setdefault(r.r_score, []).append(r.recency_days)
    for k in range(1, 5):
        assert min(by_r[k]) >= max(by_r[k + 1])


@pytest.mark.parametrize("tables", SETS)
def test_cohort_index_zero_is_full_retention(spark, tables):
    m = cohorts.retention_matrix(spark, data_dir(tables)).filter("cohort_index = 0").collect()
    assert m and all(r.retention_pct == 100.0 for r in m)


def test_category_shares_end_at_100(spark):
    rows = products.cat_contribution(spark, data_dir("sf0.01")).collect()
    assert max(r.cumulative_revenue_share_pct for r in rows) == Decimal("100.00")


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    t = load_tables(spark, data_dir("odd"))
    shuffled = Tables(**{n: df.repartition(7, F.rand(11)) for n, df in t.items()})
    for fn in (sales.sales_monthly, customers.geo_state, products.cat_performance, operations.ops_monthly):
        a, b = fn(spark, t), fn(spark, shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("tables", SETS)
def test_join_preview_equals_first_rows_of_the_full_join(spark, tables):
    from emporia.plans import quality
    from emporia.plans.clean import product_categories
    from emporia.functions.core import amount

    src = data_dir(tables)
    t = load_tables(spark, src)
    full = (
        t.shop_orders.join(t.shop_customers, "customer_id")
        .join(t.order_items, "order_id")
        .join(product_categories(t).select("product_id", "category_name", "original_category_name"), "product_id", "left")
        .select(
            "order_id", "order_item_id", "customer_unique_id", "customer_state", "order_status",
            "order_purchase_timestamp", "product_id", "original_category_name", "category_name", "seller_id",
            amount("price").alias("price"), amount("freight_value").alias("freight_value"),
        )
        .orderBy("order_id", "order_item_id")
    )
    rows = [tuple(r) for r in full.collect()]
    for n in (1, 20, 57):
        got = [tuple(r) for r in quality.dq_core_join_preview(spark, src, n=n).collect()]
        assert len(got) == min(n, len(rows))
        assert [g[:2] for g in got] == [r[:2] for r in rows[:n]]
        # rows tied on (order, line) may come in any order; below the last key they must all be there
        last = got[-1][:2]
        assert sorted(g for g in got if g[:2] != last) == sorted(r for r in rows[:n] if r[:2] != last)
        assert all(g in [r for r in rows if r[:2] == last] for g in got if g[:2] == last)
