"""Schema and money previews, SQL views, and the reconciliation of totals, on the small tables."""

from __future__ import annotations

from decimal import Decimal as D

from emporia.plans import clean, marts, quality
from emporia.sources.schemas import RAW_SCHEMAS
from emporia.sources.tables import Tables, register_views
from tests.compare import assert_same_rows
from tests.fixtures import small_tables


def test_schema_lists_every_column(spark):
    rows = [tuple(r)[:4] for r in quality.dq_schema(spark, small_tables(spark)).collect()]
    assert len(rows) == sum(len(s.fields) for s in RAW_SCHEMAS.values()) and [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert [r[1:] for r in rows if r[0] == "payments"] == [
        ("order_id", 1, "string"), ("payment_sequential", 2, "int"), ("payment_type", 3, "string"), ("payment_installments", 4, "int"), ("payment_value", 5, "bigint"),
    ]
    assert ("shop_orders", "order_purchase_timestamp", 4, "timestamp") in rows


def test_money_preview(spark):
    got = [tuple(r) for r in quality.dq_money_preview(spark, small_tables(spark), n=2).collect()]
    expected = [
        ("order_items", "o1", 1, 5890, D("58.90"), 1000, D("10.00")), ("order_items", "o1", 2, 1000, D("10.00"), 0, D("0.00")),
        ("payments", "o1", 1, 6890, D("68.90"), None, None), ("payments", "o2", 1, 2000, D("20.00"), None, None),
    ]
    assert_same_rows(got, expected)


def test_tables_are_open_to_sql(spark):
    register_views(small_tables(spark))
    sql = "SELECT order_status, count(*) FROM shop_orders JOIN order_items USING (order_id) GROUP BY 1"
    assert dict(map(tuple, spark.sql(sql).collect())) == {"delivered": 7, "shipped": 1}


def test_previews_run_nothing_while_they_are_built(spark):
    t = small_tables(spark)
    sc = spark.sparkContext
    sc.setJobGroup("building", "plans only")
    frames = [quality.dq_core_join_preview(spark, t), marts.kpi_reconciliation(spark, t)]
    assert not sc.statusTracker().getJobIdsForGroup("building")
    assert [r.order_id for r in frames[0].collect()] == ["o1", "o1", "o2", "o3", "o4", "o5"]
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_reconciliation(spark):
    t = small_tables(spark)
    got = [tuple(r) for r in marts.kpi_reconciliation(spark, t).collect()]
    # 163.90 of known customers, and two lines of 7.00 whose customer has no row.
    revenue = [(f"{grain}_revenue", D("177.90"), D("177.90"), True) for grain in ("month", "product", "category")]
    assert_same_rows(got, [*revenue, ("customer_revenue", D("163.90"), D("163.90"), True), ("delivery_split", D("4.00"), D("4.00"), True)])
    none = Tables(**{**dict(t.items()), "order_items": t.order_items.where("false")})
    assert {tuple(r)[1:] for r in marts.kpi_reconciliation(spark, none).where("check_name <> 'delivery_split'").collect()} == {(D("0.00"), D("0.00"), True)}


def test_product_dimension_agrees_with_the_cleaned_products(spark):
    t = small_tables(spark)
    columns = ["product_id", "category_name"]
    got, expected = (f(spark, t).select(columns).collect() for f in (marts.dim_products, clean.clean_products))
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    assert ("p3", "Unknown") in [tuple(r) for r in got]
