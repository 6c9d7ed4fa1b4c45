"""Hand-worked answers on the small tables for the cube and the analyses of customer behaviour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from emporia.plans import behaviour, cube, operations
from tests.compare import assert_same_rows
from tests.fixtures import ITEMS, small_tables

JAN, FEB, APR = (dt.date(2017, m, 1) for m in (1, 2, 4))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cube(spark, scratch_dir):
    got = {r[:3]: r[3:] for r in rows(cube.dashboard_cube(spark, small_tables(spark), target=scratch_dir))}
    assert got[None, None, None] == (D("163.90"), 4, 3, D("40.98"))
    assert got[None, None, "bed"] == (D("78.90"), 2, 2, D("39.45"))
    assert got[JAN, "SA", None] == (D("88.90"), 2, 2, D("44.45"))
    assert got[None, "SA", None] == (D("148.90"), 3, 2, D("49.63"))  # one person bought twice
    # The only item of April has an unknown product: it counts where no category is chosen.
    assert got[APR, None, None] == (D("15.00"), 1, 1, D("15.00"))
    assert not [k for k in got if k[0] == APR and k[2] is not None]


def test_cross_sell(spark):
    many = [("o1", 1, "p1", "s1", "2017-01-12 00:00", 100, 0)] * 500  # repeated purchases do not matter
    for items in (ITEMS, ITEMS + many):
        got = rows(behaviour.cross_sell_categories(spark, small_tables(spark, order_items=items)))
        expected = [
            ("bed", "mesa", 2, 1, 1, 50.0, 1.0), ("mesa", "bed", 1, 2, 1, 100.0, 1.0), ("bed", "Unknown", 2, 1, 1, 50.0, 1.0),
            ("Unknown", "bed", 1, 2, 1, 100.0, 1.0), ("mesa", "Unknown", 1, 1, 1, 100.0, 2.0), ("Unknown", "mesa", 1, 1, 1, 100.0, 2.0),
        ]
        assert_same_rows(got, expected)


def test_second_purchase(spark):
    got = rows(behaviour.second_purchase_by_first_experience(spark, small_tables(spark)))
    assert_same_rows(got, [("Late", "Other", 1, 1, D("100.00"), D("26.00")), ("On Time", "Positive", 1, 0, D("0.00"), None)])


def test_second_purchase_limits_orders_before_the_exchange(spark):
    plan = behaviour.second_purchase_by_first_experience(spark, small_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lifetime_value(spark):
    got = rows(behaviour.cohort_lifetime_value(spark, small_tables(spark)))
    sums = [("88.90", "88.90", "44.45"), ("60.00", "148.90", "74.45"), ("0.00", "148.90", "74.45"), ("0.00", "148.90", "74.45")]
    expected = [(JAN, i, 2, *map(D, s)) for i, s in enumerate(sums)] + [(APR, 0, 1, D("15.00"), D("15.00"), D("15.00"))]
    assert_same_rows(got, expected)


def test_carrier_performance(spark):
    got = rows(operations.carrier_delivery_performance(spark, small_tables(spark)))
    expected = [(JAN, "SA", 2, D("0.00"), 0, 2, 1, D("50.00")), (FEB, "SA", 1, D("23.00"), 0, 1, 1, D("100.00")), (APR, "SB", 1, D("6.00"), 0, 0, 0, None)]
    assert_same_rows(got, expected)
