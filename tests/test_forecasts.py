"""Delivery promises and demand forecasts: better than what they replace, and blind to what comes after the cut-off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.plans import demand, promise
from emporia.sources.store import latest_run_folder, read_current
from emporia.sources.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.fixtures import small_tables


def test_promises_are_kept_and_short(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.1"))
    scored = promise.delivery_promise_model(spark, t, target=scratch_dir)
    quality = read_current(spark, scratch_dir, "quality").first()
    assert quality.orders == scored.count() == scored.select("order_id").distinct().count() > 1000
    assert 0.87 <= quality.kept <= 0.93 and quality.mean_promise < quality.mean_estimate
    # The stored model gives the same promises again.
    model = spark.read.parquet(f"{latest_run_folder(spark, scratch_dir)}/model")
    again = promise.promise(model, promise.known_deliveries(t)).select(*scored.columns)
    assert scored.exceptAll(again).count() == 0


def test_promises_on_small_tables(spark, scratch_dir):
    t = small_tables(spark)
    rows = promise.delivery_promise_model(spark, t, dt.datetime(2017, 4, 1), target=scratch_dir).collect()
    # o1 and o2 had arrived on the next and on the same day; o3 is too young to learn from.
    assert [tuple(r) for r in rows] == [("o6", 7, 27, 1)]
    early = promise.delivery_promise_model(spark, t, dt.datetime(2017, 1, 1), target=scratch_dir).collect()
    assert {r.order_id: r.promised_days for r in early} == {"o1": 1, "o2": 12, "o3": 15, "o6": 27}


def test_demand_beats_the_last_week(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.1"))
    rows = demand.category_demand_forecast(spark, t, target=scratch_dir)
    quality = read_current(spark, scratch_dir, "quality").first()
    assert rows.agg(F.sum("actual_units")).first()[0] > 1000
    assert quality.error < 0.9 * quality.error_of_last_week
    cut = F.lit(demand.CUTOFF.isoformat()).cast("timestamp_ntz")
    past = Tables(**{**dict(t.items()), "shop_orders": t.shop_orders.where(F.col("order_purchase_timestamp") < cut)})
    blind = demand.category_demand_forecast(spark, past, target=scratch_dir)
    key = ["category_name", "week_start", F.round("forecast_units", 6)]
    assert rows.select(*key).exceptAll(blind.select(*key)).count() == 0 and blind.count() == rows.count()


def test_demand_by_hand(spark, scratch_dir):
    units = spark.createDataFrame([("bed", dt.date(2018, 1, 1), 8), ("bed", dt.date(2018, 1, 15), 4)], "category_name string, week_start date, units long")
    row = demand.forecast(units, [dt.date(2018, 1, 22)], [1.0]).first()
    assert row.forecast_units == pytest.approx((4 + 0 / 2 + 8 / 4) / 1.75) and row.last_units == 4
    rows = demand.category_demand_forecast(spark, small_tables(spark), dt.date(2017, 1, 30), target=scratch_dir).collect()
    sold = {(r.category_name, r.week_start): r.actual_units for r in rows if r.actual_units}
    assert len(rows) == 16 and {r.category_name for r in rows} == {"bed", "mesa"} and sold == {}
    with pytest.raises(ValueError):
        demand.category_demand_forecast(spark, small_tables(spark), dt.date(2017, 1, 31))
