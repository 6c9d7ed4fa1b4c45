"""Small hand-built raw tables with worked-out answers.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from emporia.sources.schemas import RAW_SCHEMAS
from emporia.sources.tables import Tables


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


ORDERS = [
    # order, customer, status, purchased, approved, carrier, delivered, estimated
    ("o1", "c1", "delivered", "2017-01-10 23:00", "2017-01-10 23:30", "2017-01-11 00:10", "2017-01-11 01:00", "2017-01-11 00:00"),
    ("o2", "c2", "delivered", "2017-01-20 10:00", "2017-01-20 11:00", "2017-01-20 12:00", "2017-01-20 18:00", "2017-02-01 00:00"),
    ("o3", "c3", "delivered", "2017-02-05 09:00", "2017-02-05 08:00", "2017-02-06 09:00", "2017-03-01 12:00", "2017-02-20 00:00"),
    ("o4", "c4", "delivered", "2017-04-01 08:00", None, None, None, "2017-04-20 00:00"),
    ("o5", "c5", "shipped", "2017-04-02 08:00", "2017-04-02 09:00", "2017-04-03 09:00", None, "2017-04-22 00:00"),
    ("o6", "c6", "delivered", "2017-04-03 08:00", "2017-04-03 09:00", "2017-04-04 08:00", "2017-04-10 08:00", "2017-04-30 00:00"),
    ("o7", "c_missing", "delivered", "2017-04-05 08:00", None, None, None, "2017-04-25 00:00"),
    ("o8", "c8", "Delivered", "2017-04-06 08:00", None, None, None, "2017-04-25 00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "01001", "springfield", "SA"),
    ("c2", "u2", "01002", "Springfield ", "SA"),
    ("c3", "u1", "01001", "springfield", "SA"),
    ("c4", "u3", "02001", None, "SB"),
    ("c5", "u2", "01002", "springfield", "SA"),
    ("c6", "u3", "02001", None, "SB"),
    ("c8", "u4", "03001", "shelbyville", "SC"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "2017-01-12 00:00", 5890, 1000),
    ("o1", 2, "p2", "s1", "2017-01-12 00:00", 1000, 0),
    ("o2", 1, "p1", "s2", "2017-01-22 00:00", 2000, 500),
    ("o3", 1, "p3", "s1", "2017-02-07 00:00", 6000, -10),
    ("o4", 1, "p_absent", "s2", "2017-04-02 00:00", 1500, 300),
    ("o5", 1, "p1", "s2", "2017-04-03 00:00", 9900, 700),
    ("o7", 1, "p2", "s1", "2017-04-06 00:00", 700, 100),
    ("o7", 1, "p2", "s1", "2017-04-06 00:00", 700, 100),
]
PRODUCTS = [
    ("p1", "cama", 10, 100, 1, 500, 10, 10, 10),
    ("p2", "mesa", None, None, None, 0, None, 5, 5),
    ("p3", None, None, None, None, 300, 3, 3, 3),
    ("p4", "raro", 5, 50, 2, 10, 1, 1, 1),
]
TRANSLATION = [("cama", "bed"), ("raro", "   "), ("unused", "unused_en")]
PAYMENTS = [
    ("o1", 1, "credit_card", 2, 6890),
    ("o2", 1, "boleto", 1, 2000),
    ("o2", 1, "boleto", 1, 2000),
    ("o3", 1, "voucher", 0, 0),
    ("o_orphan", 1, "credit_card", 1, 1200),
]
REVIEWS = [
    ("r1", "o1", 5, None, None, "2017-01-12 00:00", "2017-01-15 10:00"),
    ("r2", "o1", 2, "t", "m", "2017-01-13 00:00", "2017-01-16 10:00"),
    ("r1", "o2", 4, None, "ok", "2017-01-21 00:00", "2017-01-25 10:00"),
    ("r3", "o3", 1, None, None, "2017-03-02 00:00", "2017-03-05 10:00"),
    ("r4", "o3", 5, None, None, "2017-03-03 00:00", None),
    ("r5", "o6", 0, None, None, "2017-04-11 00:00", "2017-04-12 00:00"),
    ("r5", "o6", 0, None, None, "2017-04-11 00:00", "2017-04-12 00:00"),
    ("r6", "o_orphan", 3, None, None, "2017-04-11 00:00", "2017-04-12 00:00"),
]


def _rows(name, rows):
    schema = RAW_SCHEMAS[name]
    out = []
    for r in rows:
        out.append(tuple(ts(v) if f.dataType.typeName() == "timestamp_ntz" else v for v, f in zip(r, schema.fields)))
    return out


def small_tables(spark, **overrides) -> Tables:
    data = {
        "shop_orders": ORDERS,
        "shop_customers": CUSTOMERS,
        "order_items": ITEMS,
        "products": PRODUCTS,
        "payments": PAYMENTS,
        "reviews": REVIEWS,
        "category_translation": TRANSLATION,
    }
    data.update(overrides)
    return Tables(**{n: spark.createDataFrame(_rows(n, rows), RAW_SCHEMAS[n]) for n, rows in data.items()})
