"""The stored order history: late and repeated exports, and reading an earlier moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.plans import order_history as history
from emporia.sources.store import complete_runs, mark_complete, new_run_folder, write_snapshot
from tests.fixtures import small_tables, ts


def version(order, number, changed, exported, status, delivered=None):
    """A made-up later version of an order."""
    return (order, "c5", status, ts("2017-04-02 08:00"), None, None, ts(delivered), ts("2017-04-22 00:00"), number, ts(changed), ts(exported))


CHANGES = [
    version("new", 1, "2018-11-01 10:00", "2018-11-02", "created"),
    version("new", 3, "2018-11-03 10:00", "2018-11-04", "shipped"),
    version("new", 2, "2018-11-02 10:00", "2018-11-05", "approved"),  # arrives late
    version("new", 5, "2018-11-06 10:00", "2018-11-07", "delivered", "2018-11-06 09:00"),
    version("new", 4, "2018-11-06 10:00", "2018-11-07", "shipped"),  # same moment, outdone
    version("new", 6, "2018-11-07 10:00", "2018-11-08", "delivered", "2018-11-06 09:00"),  # changes nothing
    version("new", 6, "2018-11-07 10:00", "2018-11-08", "delivered", "2018-11-06 09:00"),
]
PERIODS = [("created", 1, 2), ("approved", 2, 3), ("shipped", 3, 6), ("delivered", 6, None)]


def frame(spark, rows):
    schema = f"{history.SHOP_ORDERS.simpleString()[7:-1]},order_version:int,changed_at:timestamp_ntz,exported_at:timestamp_ntz"
    return spark.createDataFrame(rows, schema.replace(":", " "))


def periods_of(df, order):
    rows = df.where(F.col("order_id") == order).orderBy("valid_from").collect()
    assert [r.is_current for r in rows] == [r.valid_to is None for r in rows]
    return [(r.order_status, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]


def test_exports_in_any_order(spark, scratch_dir):
    days = sorted({c[-1] for c in CHANGES})
    for name, order in (("forward", days), ("backward", days[::-1])):
        base = f"{scratch_dir}/{name}"
        history.update_history(spark, base, history.first_states(small_tables(spark)))
        for day in order:
            got = history.update_history(spark, base, frame(spark, [c for c in CHANGES if c[-1] == day]))
        assert periods_of(got, "new") == PERIODS
        assert periods_of(got, "o5") == [("shipped", None, None)]


def test_repeated_export_changes_nothing(spark, scratch_dir):
    first = history.update_history(spark, scratch_dir, frame(spark, CHANGES))
    runs = complete_runs(spark, scratch_dir), complete_runs(spark, f"{scratch_dir}/export=*")
    assert len(runs[1]) == 5
    again = history.update_history(spark, scratch_dir, frame(spark, CHANGES[::-1]))
    assert (complete_runs(spark, scratch_dir), complete_runs(spark, f"{scratch_dir}/export=*")) == runs
    assert again.exceptAll(first).count() == 0 and again.count() == 4


def test_exports_are_read_together(spark, scratch_dir):
    """Once to tell the exports apart and once to store them, however many there are."""
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize(CHANGES, 2).map(lambda row: read.add(1) or row)
    history.add_exports(spark, scratch_dir, frame(spark, rows))
    assert len(complete_runs(spark, f"{scratch_dir}/export=*")) == 5
    assert read.value == 2 * len(CHANGES)


def test_only_new_exports_are_stored(spark, scratch_dir):
    first = history.first_states(small_tables(spark))
    known = first.unionByName(frame(spark, CHANGES[:2]))
    history.add_exports(spark, scratch_dir, known)
    before = complete_runs(spark, f"{scratch_dir}/export=*")
    history.add_exports(spark, scratch_dir, first.unionByName(frame(spark, CHANGES)))
    added = set(complete_runs(spark, f"{scratch_dir}/export=*")) - set(before)
    stored = spark.read.schema(history.VERSIONS).parquet(*added)
    assert len(before) == 3 and len(added) == 3
    assert sorted(r.order_version for r in stored.collect()) == [2, 4, 5, 6, 6]


def test_exports_in_a_folder_of_their_run_are_still_read(spark, scratch_dir):
    run = new_run_folder(f"{scratch_dir}/export=earlier")
    write_snapshot(frame(spark, CHANGES[:3]).select(*history.VERSIONS.fieldNames()), f"{run}/versions")
    mark_complete(spark, run)
    assert periods_of(history.update_history(spark, scratch_dir, frame(spark, CHANGES[3:])), "new") == PERIODS


def test_goes_on_after_a_broken_load(spark, scratch_dir):
    history.update_history(spark, scratch_dir, frame(spark, CHANGES[:1]))
    history.add_exports(spark, scratch_dir, frame(spark, CHANGES))  # as if the load had ended here
    assert periods_of(history.update_history(spark, scratch_dir, frame(spark, CHANGES)), "new") == PERIODS


def test_earlier_moment(spark, scratch_dir):
    got = history.update_history(spark, scratch_dir, history.first_states(small_tables(spark)).unionByName(frame(spark, CHANGES)))
    then = lambda *at: {r.order_id: r.order_status for r in history.orders_as_of(got, dt.datetime(*at)).collect()}
    assert "new" not in then(2018, 11, 1, 9) and len(then(2018, 11, 1, 9)) == 8
    assert then(2018, 11, 3, 9)["new"] == "approved" and then(2018, 11, 3, 10)["new"] == "shipped"


def test_empty(spark, scratch_dir):
    assert history.update_history(spark, scratch_dir, frame(spark, [])).count() == 0
