"""Loading and maintaining the raw tables: ingest, quarantine of broken rows, order upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.checks import union_all
from emporia.sources.schemas import RAW_SCHEMAS
from emporia.sources.store import default_base, mark_complete, new_run_folder, read_current, write_snapshot
from emporia.sources.tables import Tables, tables_from


def ingest_raw_tables(spark: SparkSession, source, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the seven raw exports with their fixed schemas and store them unchanged.

    A missing or mistyped column stops the load before anything is written.
    Tables are written to a new ``run=...`` folder under ``target`` (default:
    ``emporia_raw`` in Spark's warehouse folder); the result counts the rows
    read per table.
    """
    t = source if isinstance(source, Tables) else tables_from(spark, source) if fmt == "parquet" else None
    if t is None:
        from emporia.sources.tables import load_tables

        t = load_tables(spark, source, fmt)
    run = new_run_folder(target or default_base(spark, "emporia_raw"))
    counts = []
    for name, df in t.items():
        folder = write_snapshot(df, f"{run}/{name}")
        counts.append(
            spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    mark_complete(spark, run)
    return union_all(counts)


def load_csv_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the seven raw exports in ``folder``, CSV files with a header, and report what the stored tables hold.

    Readers see the new tables only once all seven are stored (``store.read_current``).  A file that
    lacks a column or holds a value that does not fit stops the load, and the tables
    stored earlier stay the current ones.  Output: table_name, row_count, null_count over
    all columns, and text_length, the characters of all text columns.
    """
    target = target or default_base(spark, "emporia_raw")
    ingest_raw_tables(spark, folder, target, "csv")
    counts = []
    for name, schema in RAW_SCHEMAS.items():
        nulls = [F.count_if(F.col(c).isNull()) for c in schema.fieldNames()]
        texts = [F.coalesce(F.sum(F.length(f.name)), F.lit(0)) for f in schema.fields if f.dataType.typeName() == "string"]
        total = F.count(F.lit(1)).alias("row_count"), sum(nulls[1:], nulls[0]).alias("null_count"), sum(texts[1:], texts[0]).alias("text_length")
        counts.append(read_current(spark, target, name).agg(*total).select(F.lit(name).alias("table_name"), "row_count", "null_count", "text_length"))
    return union_all(counts)


# Row rules per raw table: (rule name, predicate that holds for a broken row).
def _rules(t: Tables):
    known_orders = t.shop_orders.select(F.col("order_id").alias("__known_order")).distinct()
    known_products = t.products.select(F.col("product_id").alias("__known_product")).distinct()
    return {
        "order_items": (
            [("order_id", "__known_order", known_orders), ("product_id", "__known_product", known_products)],
            [
                ("price_nonpositive", F.col("price") <= 0),
                ("freight_negative", F.col("freight_value") < 0),
                ("unknown_order", F.col("__known_order").isNull()),
                ("unknown_product", F.col("__known_product").isNull()),
            ],
            ["order_id", "order_item_id"],
        ),
        "payments": (
            [("order_id", "__known_order", known_orders)],
            [
                ("payment_nonpositive", F.col("payment_value") <= 0),
                ("installments_zero", F.col("payment_installments") <= 0),
                ("unknown_order", F.col("__known_order").isNull()),
            ],
            ["order_id", "payment_sequential"],
        ),
        "reviews": (
            [("order_id", "__known_order", known_orders)],
            [
                ("score_out_of_range", (F.col("review_score") < 1) | (F.col("review_score") > 5)),
                ("unknown_order", F.col("__known_order").isNull()),
            ],
            ["order_id", "review_id"],
        ),
    }


def quarantine_bad_rows(spark: SparkSession, source) -> DataFrame:
    """Every item, payment and review row, marked clean or with the rules it breaks.

    Output: table_name, row_key (the row's natural key as text), is_clean,
    broken_rules (array, empty when clean), is_first_copy (false for the
    second and later of exact repeated rows, which are quarantined as
    'repeated_row') and the row itself as JSON.  No row is dropped: filtering
    on ``is_clean`` splits the clean rows from the quarantined ones.

    Exact copies are counted, which each task does for its own rows first, and
    rows are restored from the counts.  The rules and lookups run on distinct rows.
    """
    t = tables_from(spark, source)
    parts = []
    for name, (lookups, rules, key) in _rules(t).items():
        df = getattr(t, name)
        cols = df.columns
        groups = (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("__n"))
            .withColumn("row_json", F.to_json(F.struct(*[F.col(c) for c in cols])))
        )
        checked = groups
        for col, alias, known in lookups:
            checked = checked.join(known, F.col(col) == F.col(alias), "left")
        checked = checked.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
        is_first = F.col("__copy") == 1
        broken = F.array_compact(
            F.array(
                *[F.when(F.coalesce(pred, F.lit(False)), F.lit(rule)) for rule, pred in rules],
                F.when(~is_first, F.lit("repeated_row")),
            )
        )
        parts.append(
            checked.select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("row_key"),
                (F.size(broken) == 0).alias("is_clean"),
                broken.alias("broken_rules"),
                is_first.alias("is_first_copy"),
                "row_json",
            )
        )
    return union_all(parts)


ORDER_UPDATE_COLUMNS = [
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def upsert_orders(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Merge a new export of orders into the stored orders (both with the shop_orders schema).

    Known orders take status and lifecycle dates from the export, keeping
    stored values where the export has none; new orders are added; stored
    orders absent from the export stay as they are.  A full outer join on
    order_id: each side is shuffled once.  Of several rows of an order in the
    export the one with the latest lifecycle date counts, so none is duplicated.
    Output columns: the shop_orders columns plus ``change`` ('inserted',
    'updated', 'unchanged').
    """
    s = stored.alias("s")
    latest = F.greatest(*[F.col(c) for c in ORDER_UPDATE_COLUMNS if c not in ("order_status", "order_estimated_delivery_date")])
    newest = F.max(F.struct(latest.alias("__latest"), *export.columns)).alias("row")
    e = export.groupBy("order_id").agg(newest).select("row.*").drop("__latest").alias("e")
    joined = s.join(e, F.col("s.order_id") == F.col("e.order_id"), "full")
    in_s, in_e = F.col("s.order_id").isNotNull(), F.col("e.order_id").isNotNull()
    cols = [F.coalesce(F.col("e.order_id"), F.col("s.order_id")).alias("order_id")]
    cols.append(F.coalesce(F.col("s.customer_id"), F.col("e.customer_id")).alias("customer_id"))
    cols.append(F.coalesce(F.col("s.order_purchase_timestamp"), F.col("e.order_purchase_timestamp")).alias("order_purchase_timestamp"))
    changed = F.lit(False)
    for c in ORDER_UPDATE_COLUMNS:
        cols.append(F.coalesce(F.col(f"e.{c}"), F.col(f"s.{c}")).alias(c))
        changed = changed | ~F.col(f"s.{c}").eqNullSafe(F.coalesce(F.col(f"e.{c}"), F.col(f"s.{c}")))
    change = F.when(~in_s, "inserted").when(in_e & changed, "updated").otherwise("unchanged")
    merged = joined.select(*cols, change.alias("change"))
    return merged.select(*RAW_SCHEMAS["shop_orders"].fieldNames(), "change")
