"""Loading, storing and maintaining tables: schema checks, snapshots, quarantine, upserts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporia.plans import customers, maintenance, marts, products
from emporia.sources.schemas import RAW_SCHEMAS
from emporia.sources.store import latest_run_folder, read_current
from emporia.sources.tables import CSV_FORMAT, SchemaMismatch, Tables, check_schema, load_tables
from tests.conftest import data_dir
from tests.fixtures import small_tables


def test_mistyped_or_missing_column_is_an_error(spark):
    good = spark.createDataFrame([], RAW_SCHEMAS["payments"])
    with pytest.raises(SchemaMismatch, match="payment_value is int"):
        check_schema("payments", good.withColumn("payment_value", F.lit(1)))
    with pytest.raises(SchemaMismatch, match="missing column payment_type"):
        check_schema("payments", good.drop("payment_type"))


def test_ingest_stores_tables_unchanged(spark, scratch_dir):
    src = data_dir("odd")
    counts = dict(maintenance.ingest_raw_tables(spark, src, target=scratch_dir).collect())
    run = latest_run_folder(spark, scratch_dir)
    t = load_tables(spark, src)
    for name, df in t.items():
        stored = spark.read.parquet(f"{run}/{name}")
        assert counts[name] == df.count()
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0


def test_marts_rerun_replaces_instead_of_appending(spark, scratch_dir):
    t = small_tables(spark)
    first = dict(marts.refresh_reporting_marts(spark, t, target=scratch_dir).collect())
    second = dict(marts.refresh_reporting_marts(spark, t, target=scratch_dir).collect())
    assert first == second
    assert first["fact_reviews"] == 5 and first["fact_orders"] == 8
    run = latest_run_folder(spark, scratch_dir)
    assert any(p.startswith("order_month=") for p in os.listdir(f"{run}/fact_orders"))
    assert spark.read.parquet(f"{run}/fact_order_items").count() == 8


def test_quarantine_keeps_every_row_and_names_the_rule(spark):
    t = small_tables(spark)
    q = maintenance.quarantine_bad_rows(spark, t)
    per_table = dict(q.groupBy("table_name").count().collect())
    assert per_table == {"order_items": 8, "payments": 5, "reviews": 8}
    bad = {}
    for r in q.filter(~F.col("is_clean")).collect():
        bad.setdefault((r.table_name, r.row_key), []).append(sorted(r.broken_rules))
    assert bad[("order_items", "o4|1")] == [["unknown_product"]]
    assert bad[("order_items", "o3|1")] == [["freight_negative"]]
    assert bad[("payments", "o3|1")] == [["installments_zero", "payment_nonpositive"]]
    assert bad[("payments", "o2|1")] == [["repeated_row"]]
    assert sorted(bad[("reviews", "o6|r5")]) == [["repeated_row", "score_out_of_range"], ["score_out_of_range"]]


def test_upsert_updates_known_orders_and_adds_new_ones(spark):
    schema = RAW_SCHEMAS["shop_orders"]
    t0 = dt.datetime(2018, 1, 1)
    t1 = dt.datetime(2018, 1, 9)
    stored = spark.createDataFrame(
        [("a", "ca", "shipped", t0, t0, t0, None, t1), ("b", "cb", "delivered", t0, t0, t0, t1, t1)], schema
    )
    export = spark.createDataFrame(
        [("a", "ca", "delivered", t0, t0, t0, t1, t1), ("c", "cc", "created", t1, None, None, None, t1)], schema
    )
    got = {r.order_id: r for r in maintenance.upsert_orders(stored, export).collect()}
    assert got["a"].order_status == "delivered" and got["a"].order_delivered_customer_date == t1
    assert got["a"].change == "updated"
    assert got["b"].change == "unchanged" and got["b"].order_status == "delivered"
    assert got["c"].change == "inserted"
    assert len(got) == 3


def test_quarantine_marks_all_but_one_of_each_set_of_copies(spark):
    src = data_dir("odd")
    t = load_tables(spark, src)
    q = maintenance.quarantine_bad_rows(spark, src)
    for name in ("order_items", "payments", "reviews"):
        df = getattr(t, name)
        part = q.filter(F.col("table_name") == name)
        assert part.count() == df.count()
        repeats = part.filter(F.array_contains("broken_rules", "repeated_row")).count()
        assert repeats == df.count() - df.distinct().count()


def write_csv(df, folder, name):
    """Columns in reverse order, times to the microsecond."""
    df.select(*reversed(df.columns)).write.options(**CSV_FORMAT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/{name}.csv")


def test_csv_load_keeps_every_value(spark, scratch_dir):
    t = load_tables(spark, data_dir("odd"))
    # Texts made up to trip a reader of CSV files.
    hard = ["", " ", ' "quoted", and more ', '"', '""', "a\nb", "a\r\nb", "\r", "\\", '\\"', "null", "#x", ",", "'", "\t tab ", "é\U0001f917", "NaN", "-"]
    made = [("c", f"o{i}", 5, text, hard[-i], dt.datetime(2018, 1, 1, 0, 0, 0, 7), None) for i, text in enumerate(hard)]
    t = Tables(**{**dict(t.items()), "reviews": t.reviews.union(spark.createDataFrame(made, RAW_SCHEMAS["reviews"]))})
    for name, df in t.items():
        write_csv(df, scratch_dir, name)
    report = {r.table_name: r for r in maintenance.load_csv_exports(spark, scratch_dir, f"{scratch_dir}/stored").collect()}
    for name, df in t.items():
        stored = read_current(spark, f"{scratch_dir}/stored", name)
        assert stored.schema.simpleString() == df.schema.simpleString()
        rows = Counter(map(tuple, df.collect()))
        assert Counter(map(tuple, stored.collect())) == rows, name
        values = [v for row in rows.elements() for v in row]
        expected = (rows.total(), sum(v is None for v in values), sum(len(v) for v in values if isinstance(v, str)))
        assert tuple(report[name])[1:] == expected, name


@pytest.mark.parametrize("fault", ["lacks a column", "misfit value", "short row"])
def test_csv_misfit_leaves_the_stored_tables(spark, scratch_dir, fault):
    t = small_tables(spark)
    for folder in ("good", "bad"):
        for name, df in t.items():
            if (folder, name) != ("bad", "payments"):
                write_csv(df, f"{scratch_dir}/{folder}", name)
    columns = [c for c in t.payments.columns if fault != "lacks a column" or c != "payment_type"]
    line = {c: "1" for c in columns} | ({"payment_value": "12.5"} if fault == "misfit value" else {})
    os.makedirs(f"{scratch_dir}/bad/payments.csv")
    with open(f"{scratch_dir}/bad/payments.csv/part.csv", "w") as f:
        f.write(",".join(columns) + "\n" + ",".join(list(line.values())[: 2 if fault == "short row" else None]) + "\n")
    maintenance.load_csv_exports(spark, f"{scratch_dir}/good", f"{scratch_dir}/stored")
    before = latest_run_folder(spark, f"{scratch_dir}/stored")
    with pytest.raises(Exception, match="(?i)missing column payment_type|not of type bigint: 12.5|malformed"):
        maintenance.load_csv_exports(spark, f"{scratch_dir}/bad", f"{scratch_dir}/stored")
    assert latest_run_folder(spark, f"{scratch_dir}/stored") == before
    assert read_current(spark, f"{scratch_dir}/stored", "payments").count() == 5


def test_unfinished_run_is_never_read(spark, scratch_dir):
    marts.refresh_reporting_marts(spark, small_tables(spark), target=scratch_dir)
    os.makedirs(f"{scratch_dir}/run=99999999T000000-half/fact_orders")
    assert read_current(spark, scratch_dir, "fact_orders").count() == 8


def test_repeated_order_in_an_export_is_merged_once(spark):
    stored = small_tables(spark).shop_orders
    later = stored.withColumn("order_delivered_customer_date", F.lit("2030-01-01").cast("timestamp"))
    merged = maintenance.upsert_orders(stored, stored.union(later))
    assert merged.count() == stored.count()
    assert {r[0].year for r in merged.select("order_delivered_customer_date").collect()} == {2030}


@pytest.mark.parametrize("query", [customers.cust_top20, customers.geo_city_top20, products.prod_top20_revenue, products.prod_top20_units])
def test_top_lists_sort_within_tasks_only(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
