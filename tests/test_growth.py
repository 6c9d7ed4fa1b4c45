"""Hand-worked answers for growth drivers and review words, and ranks within groups against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from emporia.plans import growth, review_words
from tests.fixtures import small_tables


def test_growth_parts_add_up(spark):
    got = [tuple(r) for r in growth.revenue_growth_drivers(spark, small_tables(spark)).collect()]
    # January: two persons, two orders, three items for 88.90.  February: one of each for 60.00.
    assert {r[:2] for r in got} == {(dt.date(2017, 2, 1), None), (dt.date(2017, 2, 1), "SA")}
    for row in got:
        assert row[2:4] == (D("60.00"), D("-28.90"))
        assert row[4:] == (D("-50.95"), D("0.00"), D("-29.80"), D("51.85"))


def test_growth_without_a_change(spark):
    items = [("o1", 1, "p1", "s1", "2017-01-12 00:00", 3000, 0), ("o2", 1, "p1", "s1", "2017-01-12 00:00", 3000, 0), ("o3", 1, "p1", "s1", "2017-01-12 00:00", 6000, 0)]
    row = growth.revenue_growth_drivers(spark, small_tables(spark, order_items=items)).first()
    assert row.revenue_change == 0 and row.customers_part == -row.price_part == D("-41.59")


def test_quarter_starts():
    assert growth.quarter_starts(dt.date(2017, 10, 1), dt.date(2018, 4, 1)) == [dt.date(2017, 10, 1), dt.date(2018, 1, 1), dt.date(2018, 4, 1)]
    assert growth.quarter_starts(dt.date(2017, 10, 1), dt.date(2018, 3, 31))[-1] == dt.date(2018, 1, 1)


def test_migration_without_sales(spark):
    assert growth.segment_migration(spark, small_tables(spark, order_items=[])).count() == 0


def test_words_of_reviews(spark):
    at = "2017-01-15 10:00"
    made_up = [
        ("r1", "o1", 1, "ATRASADO!", "não chegou; 2x não", at, at),  # o1 and o3 arrived late
        ("r1", "o1", 1, "ATRASADO!", "não chegou; 2x não", at, at),
        ("r2", "o1", 5, None, "chegou", at, at),
        ("r3", "o2", 4, "", "nao", at, at),
        ("r4", "o2", 3, None, "123 ...", at, at),
        ("r5", "o3", 0, None, "ignorado", at, at),
    ]
    got = {r[0]: tuple(r[1:4]) for r in review_words.review_complaint_words(spark, small_tables(spark, reviews=made_up)).collect()}
    assert got == {"atrasado": (1, 0, 1), "não": (1, 0, 1), "chegou": (1, 1, 1), "x": (1, 0, 1), "nao": (0, 1, 0)}
