"""What revenue growth comes from, and how customers move between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import dec2, money
from emporia.operators.lineage import materialize
from emporia.operators.ranking import ntile_in_groups
from emporia.plans.customers import frequency_score, segment
from emporia.plans.facts import STABLE_START, delivered_order_sales
from emporia.sources.tables import tables_from

FIRST_ANALYSIS = dt.date(2017, 4, 1)


def revenue_growth_drivers(spark: SparkSession, source) -> DataFrame:
    """Split each month's change in revenue among customers, orders per customer, items per order and price per item.

    One row per month and customer state, and one with a null state for all states
    together.  Each factor's part is its logarithmic growth, scaled so that the four parts
    add up to the change.  Orders whose customer has no state count for all states only.
    Months without revenue in the month before have no row.
    """
    sales = delivered_order_sales(tables_from(spark, source))
    # Every order counts for its state and for all states; one row per person is exchanged for each.
    areas = F.explode(F.array_distinct(F.array("customer_state", F.lit(None))))
    each = sales.select("order_month", areas.alias("customer_state"), "customer_unique_id", "item_count", "item_cents")
    sums = [F.sum("item_count").alias("items"), F.sum("item_cents").alias("cents")]
    persons = each.groupBy("order_month", "customer_state", "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"), *sums)
    months = persons.groupBy("order_month", "customer_state").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("orders").alias("orders"), F.sum("items").alias("items"), F.sum("cents").alias("cents")
    )
    # From here on one row per calendar month and state.
    by_month = Window.partitionBy("customer_state").orderBy("order_month")
    figures = F.struct("order_month", "persons", "orders", "items", "cents")
    pairs = months.withColumn("last", F.lag(figures).over(by_month)).where(
        (F.col("order_month") > F.lit(STABLE_START).cast("date"))
        & (F.col("last.order_month") == F.add_months("order_month", -1))
        & (F.col("cents") > 0)
        & (F.col("last.cents") > 0)
    )

    def growth(name: str) -> Column:
        return F.log(F.col(name).cast("double") / F.col(f"last.{name}"))

    change = F.col("cents") - F.col("last.cents")
    scale = F.when(change == 0, F.col("cents").cast("double")).otherwise(change / growth("cents")) / 100
    parts = {
        "customers_part": growth("persons"),
        "frequency_part": growth("orders") - growth("persons"),
        "basket_part": growth("items") - growth("orders"),
        "price_part": growth("cents") - growth("items"),
    }
    return pairs.select(
        "order_month",
        "customer_state",
        money("cents").alias("revenue"),
        money(change).alias("revenue_change"),
        *[dec2(scale * part).alias(name) for name, part in parts.items()],
    )


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of quarters from ``first`` (one of them) to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month, 3)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def segment_migration(spark: SparkSession, source) -> DataFrame:
    """How many customers went from which segment to which within each quarter, and what they bought in it.

    For each first day of a quarter the segments are formed from earlier purchases only.
    Customers that tie on recency or on value are ranked by their id, so results
    repeat exactly.  A customer without an earlier segment comes from 'New'.
    """
    sales = delivered_order_sales(tables_from(spark, source))
    next_quarter = F.to_date(F.add_months(F.trunc(F.to_date("order_purchase_timestamp"), "quarter"), 3))
    # One row per person and quarter with purchases; everything below starts from these.
    quarters = materialize(
        sales.groupBy("customer_unique_id", next_quarter.alias("known_from")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("item_cents").alias("cents"), F.max(F.to_date("order_purchase_timestamp")).alias("last_day")
        )
    )
    latest = quarters.agg(F.max("last_day")).first()[0]
    dates = quarter_starts(dt.date(FIRST_ANALYSIS.year, FIRST_ANALYSIS.month - 3, 1), max(latest or FIRST_ANALYSIS, FIRST_ANALYSIS))

    def then(day: dt.date) -> Column:
        known = lambda c: F.when(F.col("known_from") <= F.lit(day), F.col(c))
        return F.struct(
            F.lit(day).alias("analysis_date"),
            F.sum(known("orders")).alias("frequency"),
            F.sum(known("cents")).alias("cents"),
            F.datediff(F.max(known("last_day")), F.lit(day)).alias("minus_recency"),
        )

    persons = quarters.groupBy("customer_unique_id").agg(F.array(*map(then, dates)).alias("then"))
    known = persons.select("customer_unique_id", F.inline("then")).where("frequency > 0")
    for value, score in (("minus_recency", "r_score"), ("cents", "m_score")):
        known = ntile_in_groups(known, "analysis_date", value, "customer_unique_id", 5, score)
    scored = known.withColumn("segment", segment(F.col("r_score"), frequency_score(F.col("frequency")), F.col("m_score")))
    # Who is known at one date is known at all later ones: the row before is that of three months earlier.
    before = F.lag(F.struct("segment", "frequency", "cents")).over(Window.partitionBy("customer_unique_id").orderBy("analysis_date"))
    moves = scored.withColumn("before", before).where((F.col("analysis_date") >= F.lit(FIRST_ANALYSIS)) & F.lit(latest is not None and latest >= FIRST_ANALYSIS))
    return (
        moves.groupBy("analysis_date", F.coalesce("before.segment", F.lit("New")).alias("previous_segment"), "segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("frequency") > F.coalesce("before.frequency", F.lit(0))).alias("buyers"),
            F.sum(F.col("cents") - F.coalesce("before.cents", F.lit(0))).alias("cents"),
        )
        .select("analysis_date", "previous_segment", "segment", "customers", "buyers", money("cents").alias("revenue"))
    )
