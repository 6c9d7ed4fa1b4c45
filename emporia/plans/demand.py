"""Units of each product category to be expected in the coming weeks.

The forecast of a category is a mean of its earlier weeks in which older ones count less.
How fast their weight halves is learnt: earlier dates are forecast with each of
several half-lives, and the one with the smallest errors is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.lineage import materialize
from emporia.plans.clean import product_categories
from emporia.plans.facts import delivered_orders
from emporia.sources.store import default_base, mark_complete, new_run_folder, write_snapshot
from emporia.sources.tables import Tables, tables_from

CUTOFF = dt.date(2018, 6, 4)  # a Monday
WEEKS = 8
HALF_LIVES = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0]  # in weeks
TRIALS = 4  # earlier dates to learn from, eight weeks apart


def weekly_units(t: Tables) -> DataFrame:
    """Delivered units per category and week (its Monday); weeks without any have no row."""
    orders = delivered_orders(t).select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "week").alias("week_start"))
    # Summed by product first: few rows meet the products.
    products = t.order_items.select("order_id", "product_id").join(orders, "order_id").groupBy("product_id", "week_start").agg(F.count(F.lit(1)).alias("units"))
    named = products.join(product_categories(t).select("product_id", "category_name"), "product_id")
    return named.groupBy("category_name", "week_start").agg(F.sum("units").alias("units"))


def forecast(units: DataFrame, dates: list[dt.date], half_lives: list[float]) -> DataFrame:
    """Units a week from each of ``dates`` on, from earlier weeks only: (category_name, date, half_life, forecast_units, last_units).

    Weeks without sales since a category's first one count as zero.  ``last_units`` are those of the last week before the date.
    """
    choices = units.sparkSession.createDataFrame([(d, h) for d in dates for h in half_lives], "date date, half_life double")
    age = F.datediff("date", "week_start") / 7 - 1
    known = units.join(F.broadcast(choices), F.col("week_start") < F.col("date")).withColumn("age", age)
    fading = F.pow(F.lit(0.5), 1 / F.col("half_life"))
    sums = known.groupBy("category_name", "date", "half_life").agg(
        F.sum(F.col("units") * F.pow(fading, F.col("age"))).alias("weighted"),
        F.max("age").alias("oldest"),
        F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("units"))), F.lit(0)).alias("last_units"),
    )
    weights = (1 - F.pow(fading, F.col("oldest") + 1)) / (1 - fading)
    return sums.select("category_name", "date", "half_life", (F.col("weighted") / weights).alias("forecast_units"), "last_units")


def with_actual_units(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """A row for each of the eight weeks of every forecast, with what was sold then."""
    weeks = forecasts.withColumn("week_start", F.explode(F.sequence("date", F.date_add("date", 7 * WEEKS - 7), F.expr("interval 7 days"))))
    return weeks.join(units, ["category_name", "week_start"], "left").withColumn("actual_units", F.coalesce("units", F.lit(0))).drop("units")


def learn_half_life(units: DataFrame, cutoff: dt.date) -> float:
    """The half-life with the smallest errors over the last weeks before ``cutoff``; a middle one if nothing is known of these."""
    past = units.where(F.col("week_start") < F.lit(cutoff))
    dates = [cutoff - dt.timedelta(weeks=WEEKS * (i + 1)) for i in range(TRIALS)]
    errors = with_actual_units(forecast(past, dates, HALF_LIVES), past).groupBy("half_life").agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("error"))
    best = errors.orderBy(F.round("error", 6), "half_life").first()
    return best.half_life if best else HALF_LIVES[len(HALF_LIVES) // 2]


def category_demand_forecast(spark: SparkSession, source, cutoff: dt.date = CUTOFF, target: str | None = None) -> DataFrame:
    """Forecast and actual units per category for the eight weeks from the Monday ``cutoff`` on.

    The half-life and the forecast's summed errors, beside those of repeating the last week, are
    stored in a new run under ``target`` (default: ``emporia_demand`` in the warehouse folder).
    """
    if cutoff.weekday():
        raise ValueError(f"{cutoff} is not a Monday")
    units = materialize(weekly_units(tables_from(spark, source)))
    half_life = learn_half_life(units, cutoff)
    rows = materialize(with_actual_units(forecast(units, [cutoff], [half_life]), units))
    error = lambda c: F.coalesce(F.sum(F.abs(F.col(c) - F.col("actual_units"))), F.lit(0)).cast("double")
    quality = rows.agg(F.lit(half_life).alias("half_life"), error("forecast_units").alias("error"), error("last_units").alias("error_of_last_week"))
    run = new_run_folder(target or default_base(spark, "emporia_demand"))
    write_snapshot(quality, f"{run}/quality")
    mark_complete(spark, run)
    return rows.select("category_name", "week_start", "actual_units", "forecast_units")
