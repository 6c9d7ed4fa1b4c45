"""Analyses on small hand-built tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal as D

import pytest

from emporia.plans import clean, cohorts, customers, eda, facts, maintenance, marts, operations, outliers, products, quality, sales
from emporia.sources.tables import Tables
from tests.fixtures import ITEMS, ORDERS, small_tables


@pytest.fixture(scope="module")
def t(spark):
    return small_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpi_summary_counts_items_of_delivered_orders_with_customer(spark, t):
    # o1 68.90 + o2 20.00 + o3 60.00 + o4 15.00; o7 has no customer row, o8 status differs in case.
    assert rows(sales.sales_kpi_summary(spark, t)) == [(D("163.90"), 4, 3, D("40.98"))]


def test_delivered_orders_counted_without_items(spark, t):
    assert rows(sales.sales_delivered_orders(spark, t)) == [(6,)]


def test_monthly(spark, t):
    got = sorted(rows(sales.sales_monthly(spark, t)))
    assert got == [
        (dt.date(2017, 1, 1), D("88.90"), 2, 2, D("44.45")),
        (dt.date(2017, 2, 1), D("60.00"), 1, 1, D("60.00")),
        (dt.date(2017, 4, 1), D("15.00"), 1, 1, D("15.00")),
    ]


def test_growth_is_null_across_a_missing_month(spark, t):
    got = sorted(rows(sales.sales_mom_revenue(spark, t)))
    # April also holds o7's 14.00 (no customer join here).
    assert got == [
        (dt.date(2017, 1, 1), D("88.90"), None, None),
        (dt.date(2017, 2, 1), D("60.00"), D("88.90"), D("-32.51")),
        (dt.date(2017, 4, 1), D("29.00"), D("60.00"), None),
    ]


def test_fan_out_safe_order_totals(spark, t):
    got = {r[0]: r[1:] for r in rows(sales.orders_items_payments(spark, t))}
    assert got["o2"] == (1, D("20.00"), D("40.00"))
    assert got["o7"] == (2, D("14.00"), None)
    assert got["o_orphan"] == (0, None, D("12.00"))


def test_repeat_rate_and_revenue_by_type(spark, t):
    assert rows(customers.cust_repeat_rate(spark, t)) == [(3, 2, D("66.67"))]
    got = sorted(rows(customers.cust_revenue_by_type(spark, t)))
    assert got == [
        ("One-time Customer", 1, D("20.00"), D("20.00"), D("12.20")),
        ("Repeat Customer", 2, D("143.90"), D("71.95"), D("87.80")),
    ]


def test_rfm_analysis_date_comes_from_any_delivered_order(spark, t):
    got = {r[0]: r[3:] for r in rows(customers.rfm_metrics(spark, t))}
    # o8 is not delivered (status differs in case); o7 (2017-04-05, no customer row) sets 2017-04-06.
    assert got["u1"] == (60, 2, D("128.90"))
    assert got["u2"] == (76, 1, D("20.00"))
    assert got["u3"] == (5, 1, D("15.00"))


def test_segments_follow_scores(spark, t):
    seg = rows(customers.rfm_segments(spark, t))
    assert len(seg) == 3
    for _, r, f, m, code, name in seg:
        assert code == f"{r}{f}{m}"
        assert name == customers_segment_py(r, f, m)


def customers_segment_py(r, f, m):
    if r >= 4 and f >= 4 and m >= 4:
        return "Champions"
    if r >= 3 and f >= 4:
        return "Loyal Customers"
    if r >= 4 and 2 <= f <= 3:
        return "Potential Loyalists"
    if r == 5 and f == 1:
        return "Recent Customers"
    if r <= 2 and f >= 2:
        return "At Risk"
    if f == 1 and m == 5:
        return "High-Value One-Time"
    if r <= 2 and f == 1:
        return "Inactive One-Time"
    return "Needs Attention"


def test_frequency_score_rule(spark):
    df = spark.createDataFrame([(n,) for n in range(1, 8)], "n long")
    got = [r[0] for r in df.select(customers.frequency_score(df.n)).orderBy(df.n).collect()]
    assert got == [1, 2, 3, 4, 4, 5, 5]


def test_delivery_rules(spark, t):
    # Valid: o1 (1 day, late by timestamp), o2 (0 days), o3 (24 days, late), o6 (7 days).
    assert rows(operations.ops_delivery_kpis(spark, t)) == [(4, D("8.00"), 0, 24)]
    assert sorted(rows(operations.ops_on_time(spark, t))) == [("Late", 2, D("50.00")), ("On Time", 2, D("50.00"))]
    assert rows(operations.ops_late_severity(spark, t)) == [(2, D("4.50"), 9)]


def test_latest_review_null_answer_ranks_lowest(spark, t):
    got = {r[0]: (r[1], r[2]) for r in rows(facts.latest_reviews(spark, t))}
    assert got == {"o1": ("r2", 2), "o2": ("r1", 4), "o3": ("r3", 1), "o6": ("r5", 0), "o_orphan": ("r6", 3)}


def test_review_scores_by_delivery_status(spark, t):
    got = sorted(rows(operations.ops_review_by_status(spark, t)))
    assert got == [("Late", 2, D("1.50"), D("0.00")), ("On Time", 2, D("2.00"), D("50.00"))]


def test_categories(spark, t):
    got = {r[0]: r[1] for r in rows(clean.clean_products(spark, t))}
    assert got == {"p1": "bed", "p2": "mesa", "p3": "Unknown", "p4": "   "}
    perf = {r[0]: r[3] for r in rows(products.cat_performance(spark, t))}
    assert perf[None] == 1  # p_absent keeps a null category of its own


def test_quality_checks(spark, t):
    assert sorted(rows(quality.dq_orphans(spark, t))) == [
        ("items_without_order", 0),
        ("items_without_product", 1),
        ("orders_without_customer", 1),
        ("payments_without_order", 1),
        ("reviews_without_order", 1),
    ]
    assert rows(quality.dq_dup_order_items(spark, t)) == [("o7", 1, 2)]
    assert sorted(rows(quality.dq_dup_review_id(spark, t))) == [("r1", 2), ("r5", 2)]
    assert rows(quality.dq_blank_translation(spark, t)) == [("raro", "   ")]
    assert rows(quality.dq_untranslated(spark, t)) == [("mesa",)]
    checks = dict(rows(quality.dq_date_order_violations(spark, t)))
    assert checks == {"approval_before_purchase": 1, "delivery_before_purchase": 0, "delivery_before_carrier": 0}


def test_iqr_fences_and_candidates(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100, 0, None)], "price int")
    f = outliers.iqr_fences(df, "price", outliers.price_valid(), "price").collect()[0]
    assert (f.valid_observations, f.missing_values, f.rule_invalid_values) == (5, 1, 1)
    assert (f.q1, f.q3, f.lower_bound, f.upper_bound) == (2.0, 4.0, -1.0, 7.0)
    flagged = outliers.flag(df, "price", outliers.price_valid(), outliers.iqr_fences(df, "price", outliers.price_valid(), "p"), "c")
    assert sorted(r.price for r in flagged.filter("c").collect()) == [100]


def test_iqr_without_valid_value_fails(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,)], "price int")
    with pytest.raises(Exception, match="no valid value"):
        outliers.iqr_fences(df, "price", outliers.price_valid(), "price").collect()


def test_cohort_observed_zero_and_masked(spark):
    orders = [
        ("a1", "ca", "delivered", "2016-12-05 10:00", None, None, None, "2016-12-20 00:00"),
        ("a2", "ca2", "delivered", "2017-03-05 10:00", None, None, None, "2017-03-20 00:00"),
        ("b1", "cb", "delivered", "2017-01-05 10:00", None, None, None, "2017-01-20 00:00"),
    ]
    cust = [("ca", "ua", "1", None, "S"), ("ca2", "ua", "1", None, "S"), ("cb", "ub", "1", None, "S")]
    tt = small_tables(spark, shop_orders=orders, shop_customers=cust)
    got = {(r[0], r[1]): r[2] for r in cohorts.retention_masked(spark, tt).collect()}
    jan = dt.date(2017, 1, 1)
    # Index range 0..3 comes from the excluded December cohort; January is observable up to index 2.
    assert [got[(jan, i)] for i in range(4)] == [100.0, 0.0, 0.0, None]
    avg = dict(rows(cohorts.retention_average(spark, tt)))
    assert avg == {1: 0.0, 2: 0.0, 3: None}


def test_dashboard_slicers(spark, t):
    # Category "bed" is product p1: 58.90 in o1 and 20.00 in o2, both bought from state SA in January.
    assert rows(marts.dashboard_kpis(spark, t, category="bed")) == [(D("78.90"), 2, 2, D("39.45"))]
    assert rows(marts.dashboard_kpis(spark, t, state="SA", date_from="2017-01-11")) == [(D("80.00"), 2, 2, D("40.00"))]
    assert rows(marts.dashboard_kpis(spark, t, category="bed", state="SB")) == [(D("0.00"), 0, 0, None)]
    assert rows(marts.dashboard_monthly(spark, t, state="SA", date_to="2017-01-31")) == [(dt.date(2017, 1, 1), D("88.90"), 2)]
    assert rows(marts.dashboard_top10_states(spark, t, category="bed", date_from="2017-01-20")) == [("SA", D("20.00"), 1)]
    assert rows(marts.dashboard_top10_categories(spark, t, category="bed", date_to="2017-01-20")) == [("bed", D("78.90"), 2)]
    # o2 came on the day of purchase, o3 after 24 days and late; their latest scores are 4 and 1.
    assert rows(marts.dashboard_delivery(spark, t, state="SA", date_from="2017-01-20")) == [(2, D("50.00"), D("12"), D("2.5"))]


def test_profile_of_the_sales_frame(spark, t):
    got = {r["column_name"]: r for r in eda.eda_profile(spark, t).collect()}
    # Prices of the frame: 10.00, 15.00, 20.00, 58.90, 60.00.
    price = got["price"]
    assert (price["non_null_count"], price["distinct_count"]) == (5, 5)
    assert (price["min"], price["q1"], price["median"], price["q3"], price["max"]) == (10.0, 15.0, 20.0, 58.9, 60.0)
    assert price["mean"] == pytest.approx(32.78)
    assert got["customer_unique_id"]["most_frequent"] == "u1" and got["customer_unique_id"]["median"] is None


def test_profile_works_the_frame_out_once(spark, t):
    read = spark.sparkContext.accumulator(0)
    lines = t.order_items.rdd.map(lambda row: read.add(1) or row)
    counted = Tables(**{**dict(t.items()), "order_items": spark.createDataFrame(lines, t.order_items.schema)})
    assert len(rows(eda.eda_profile(spark, counted))) == len(eda.FRAME_COLUMNS)
    assert read.value == len(ITEMS)


def test_profile_of_nulls_and_equal_amounts(spark):
    prices, fees = ["10.10", "10.10", "10.30", "9999999999.99", None], ["0.25", "0.25", "0.25", None, None]
    lines = [(f"o{i}", "u", None, "SA", "12.5", None, price and D(price), fee and D(fee)) for i, (price, fee) in enumerate(zip(prices, fees))]
    texts = [f"{c} string" for c in eda.FRAME_COLUMNS if c not in eda.MONEY]
    frame = spark.createDataFrame(lines, ", ".join([*texts, *[f"{c} decimal(12,2)" for c in eda.MONEY]]))
    got = {r.column_name: r for r in eda.profile(frame).collect()}
    amounts = [float(p) for p in prices if p]
    assert got["price"].mean == pytest.approx(statistics.mean(amounts)) and got["price"].std == pytest.approx(statistics.stdev(amounts))
    assert tuple(got["freight_value"])[1:] == (3, 1, "0.25", 0.25, 0.0, 0.25, 0.25, 0.25, 0.25, 0.25)
    assert tuple(got["product_id"])[1:] == (5, 1, "12.5", *[None] * 7) and tuple(got["category_name"])[1:] == (0, 0, *[None] * 8)
    by_rows = {r.column_name: r for r in eda.profile(frame, eda.amount_summary(frame)).collect()}
    assert all(tuple(by_rows[c])[1:] == pytest.approx(tuple(got[c])[1:]) for c in eda.MONEY)
    single = {r.column_name: r for r in eda.profile(frame.where("order_id = 'o2'")).collect()}
    assert (single["price"].mean, single["price"].std) == (10.3, None)
    assert {(r.non_null_count, r.mean, r.std) for r in eda.profile(frame.limit(0)).collect()} == {(0, None, None)}


def test_repeated_orders_in_an_export_are_merged_once(spark, t):
    shipped = next(o for o in ORDERS if o[0] == "o5")
    delivered = (*shipped[:2], "delivered", *shipped[3:6], "2017-04-09 10:00", shipped[7])
    export = small_tables(spark, shop_orders=[shipped, delivered, shipped]).shop_orders
    merged = maintenance.upsert_orders(t.shop_orders, export)
    assert merged.count() == len(ORDERS)
    got = merged.filter("order_id = 'o5'").select("order_status", "change").collect()
    assert [tuple(r) for r in got] == [("delivered", "updated")]
