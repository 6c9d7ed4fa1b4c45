"""Every state that each order went through, so that a report can be repeated as of an earlier moment.

The history lies in a base folder.  ``<base>/export=<digest>`` holds the versions of one
export each; they are only ever added.  An export is known by a digest of its rows, so one that
arrives again is not stored again, and one whose load broke off is.
``<base>/run=<run>/orders_history`` is the history made from them: which period each state
covers.  A version that arrives late finds its place there by the time of the change.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.plans.incremental import rows_digest
from emporia.sources.schemas import SHOP_ORDERS
from emporia.sources.store import complete_runs, default_base, mark_complete, new_run_folder, read_current, write_snapshot
from emporia.sources.tables import Tables, tables_from
from emporia.streaming.common import overwrite_partitions

STATE = SHOP_ORDERS.fieldNames()
VERSIONS = T.StructType([*SHOP_ORDERS.fields, T.StructField("order_version", T.IntegerType()), T.StructField("changed_at", T.TimestampNTZType())])


def add_exports(spark: SparkSession, base: str, versions: DataFrame) -> None:
    """Store those exports in ``versions`` that are new and take them in one after another by ``exported_at``.

    ``versions`` has the columns of the order table, ``order_version``, ``changed_at`` and ``exported_at``.
    It is read twice however many exports it holds: to tell them apart, and to write the new ones.
    Only a digest of each export comes to the driver.
    """
    base = base.rstrip("/")
    stored = {run.rsplit("/export=", 1)[1].split("/")[0] for run in complete_runs(spark, f"{base}/export=*")}
    exports = versions.groupBy("exported_at").agg(rows_digest(versions.columns).alias("digest")).orderBy("exported_at").collect()
    names = {hashlib.sha256(export.digest.encode()).hexdigest()[:32]: export.exported_at for export in exports}
    new = {name: at for name, at in names.items() if name not in stored}
    if not new:
        return
    run = new_run_folder(base).rsplit("/run=", 1)[1]
    at = F.col("exported_at")
    # The join would find the new exports too, but only a filter spares reading the others.
    dated = [F.lit(str(moment)).cast("timestamp_ntz") for moment in new.values() if moment is not None]
    wanted = versions.where(at.isin(*dated) | (at.isNull() & F.lit(None in new.values())))
    folders = F.broadcast(spark.createDataFrame([*new.items()], "export string, moment timestamp_ntz"))
    rows = wanted.join(folders, at.eqNullSafe(F.col("moment"))).select(*VERSIONS.fieldNames(), "export", F.lit(run).alias("run"))
    overwrite_partitions(rows, base, ["export", "run"])
    for name in new:
        mark_complete(spark, f"{base}/export={name}/run={run}")


def periods(versions: DataFrame) -> DataFrame:
    """The periods (valid_from, valid_to, is_current) of all states in ``versions``, in any order and with repeats.

    Of several versions of an order with the same ``changed_at`` the greatest
    ``order_version`` counts.  One that changes nothing lets the state before it go on.  A null
    ``changed_at`` stands for the time before all changes.
    """
    state = F.struct(*STATE)
    # Repeats and outdone versions leave in the tasks that read them.
    last = F.max(F.struct("order_version", *[c for c in STATE if c != "order_id"])).alias("last")
    states = versions.groupBy("order_id", "changed_at").agg(last).select("order_id", "changed_at", "last.*")
    in_order = Window.partitionBy("order_id").orderBy(F.col("changed_at").asc_nulls_first())
    changes = states.withColumn("before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("before")))
    later = F.lead("changed_at").over(in_order)
    return changes.select(*STATE, F.col("changed_at").alias("valid_from"), later.alias("valid_to"), later.isNull().alias("is_current"))


def update_history(spark: SparkSession, base: str, versions: DataFrame) -> DataFrame:
    """Take in exports and give back the history; it is written anew only if an export is newer than it."""
    base = base.rstrip("/")
    add_exports(spark, base, versions)
    exports, histories = complete_runs(spark, f"{base}/export=*"), complete_runs(spark, base)
    newest = lambda runs: max((run.rsplit("run=", 1)[1] for run in runs), default="")
    if not histories or newest(exports) > newest(histories):
        # Exports stored by earlier releases lie one folder deeper, in ``versions``.
        read = spark.read.schema(VERSIONS).option("recursiveFileLookup", True)
        stored = read.parquet(*exports) if exports else spark.createDataFrame([], VERSIONS)
        run = new_run_folder(base)
        write_snapshot(periods(stored), f"{run}/orders_history")
        mark_complete(spark, run)
    return read_current(spark, base, "orders_history")


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The order table as it stood at ``moment``; put it in place of today's to repeat a report."""
    at: Column = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*STATE)


def first_states(t: Tables) -> DataFrame:
    """The order table as an export of its own, from before all changes."""
    never = F.lit(None).cast("timestamp_ntz")
    return t.shop_orders.select("*", F.lit(0).alias("order_version"), never.alias("changed_at"), never.alias("exported_at"))


def orders_history(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The states of all orders of the export ``source`` and of its later changes (``order_changes``), with their periods.

    With ``target`` a history stored there goes on; otherwise a new one is begun in the warehouse folder.
    """
    changes = spark.read.parquet(f"{source.rstrip('/')}/order_changes.parquet")
    first = first_states(tables_from(spark, source))
    return update_history(spark, target or new_run_folder(default_base(spark, "emporia_order_history")), first.unionByName(changes))
