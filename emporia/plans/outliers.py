"""IQR outlier audit of item price, freight and delivery time, and the delivery drill-downs.

Rows are first counted per distinct value (cents, days), for all columns of a
table in one pass.  The exact quartiles, interpolated at position p*(n-1) over
the valid values, and all totals follow from these counts.  The fences are
broadcast to every row, so flagging is a map-only pass.  Nothing is removed:
rows are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import amount, calendar_days
from emporia.operators.guards import require, unique_key
from emporia.operators.reduce import interpolated_quantiles
from emporia.operators.checks import union_all
from emporia.plans.facts import customer_rows, deliveries
from emporia.sources.tables import Tables, tables_from

PRICE, FREIGHT, DAYS = "Product price", "Freight value", "Delivery days"


def value_counts(df: DataFrame, measures: list[tuple[str, str, F.Column]]) -> DataFrame:
    """metric, value, valid, n: rows of ``df`` per distinct value of each measure (metric, column, validity)."""
    values = F.array(
        *[
            F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("value"), valid.alias("valid"))
            for metric, c, valid in measures
        ]
    )
    return df.select(F.inline(values)).groupBy("metric", "value", "valid").agg(F.count(F.lit(1)).alias("n"))


def fences_of(counts: DataFrame, metrics: list[str]) -> DataFrame:
    """Per metric: counts of valid, missing and rule-invalid values, quartiles and fences.

    A metric without any valid value makes the job fail.
    """
    valid, value, n = F.col("valid"), F.col("value"), F.col("n")

    def figures(metric: str) -> F.Column:
        own = F.col("metric") == metric
        rows = lambda which: F.coalesce(F.sum(F.when(own & which, n)), F.lit(0))
        return F.struct(
            F.lit(metric).alias("metric"),
            rows(valid).alias("valid_observations"),
            rows(value.isNull()).alias("missing_values"),
            rows(value.isNotNull() & ~valid).alias("rule_invalid_values"),
            F.percentile(F.when(own & valid, value), [0.25, 0.75], n).alias("__q"),
        )

    stats = counts.agg(F.array(*map(figures, metrics)).alias("__all")).select(F.inline("__all"))
    stats = require(
        stats, F.col("valid_observations") > 0, F.concat(F.lit("IQR audit: no valid value for "), F.col("metric"))
    )
    iqr = F.col("__q")[1] - F.col("__q")[0]
    return stats.select(
        "metric",
        "valid_observations",
        "missing_values",
        "rule_invalid_values",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("q3"),
        iqr.alias("iqr"),
        (F.col("__q")[0] - 1.5 * iqr).alias("lower_bound"),
        (F.col("__q")[1] + 1.5 * iqr).alias("upper_bound"),
    )


def iqr_fences(df: DataFrame, value: str, valid: F.Column, metric: str) -> DataFrame:
    """The fences of one column of ``df``, as one row."""
    return fences_of(value_counts(df, [(metric, value, valid)]), [metric])


def flag(df: DataFrame, value: str, valid: F.Column, fences: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: valid and strictly outside the fences."""
    f = fences.select(F.col("lower_bound").alias(f"__lo_{out}"), F.col("upper_bound").alias(f"__hi_{out}"))
    v = F.col(value).cast("double")
    flagged = df.crossJoin(F.broadcast(f)).withColumn(
        out, F.coalesce(valid & ((v < F.col(f"__lo_{out}")) | (v > F.col(f"__hi_{out}"))), F.lit(False))
    )
    return flagged.drop(f"__lo_{out}", f"__hi_{out}")


def items(t: Tables) -> DataFrame:
    """All item rows, every status, money in currency units."""
    return t.order_items.select(
        "order_id", "order_item_id", "product_id", amount("price").alias("price"), amount("freight_value").alias("freight_value")
    )


def price_valid() -> F.Column:
    return F.coalesce(F.col("price") > 0, F.lit(False))


def freight_valid() -> F.Column:
    return F.coalesce(F.col("freight_value") >= 0, F.lit(False))


def days_valid() -> F.Column:
    return F.coalesce(F.col("delivery_days") >= 0, F.lit(False))


def delivery_frame(t: Tables) -> DataFrame:
    return deliveries(t).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "delivery_days",
        "is_on_time",
    )


def flagged_deliveries(t: Tables) -> DataFrame:
    d = delivery_frame(t)
    fences = iqr_fences(d, "delivery_days", days_valid(), DAYS)
    return flag(d, "delivery_days", days_valid(), fences, "is_iqr_outlier")


def item_measures() -> list[tuple[str, str, F.Column]]:
    return [(PRICE, "price", price_valid()), (FREIGHT, "freight_value", freight_valid())]


def flagged_items(t: Tables) -> DataFrame:
    i = items(t)
    fences = fences_of(value_counts(i, item_measures()), [PRICE, FREIGHT])
    i = flag(i, "price", price_valid(), fences.filter(F.col("metric") == PRICE), "price_outlier")
    return flag(i, "freight_value", freight_valid(), fences.filter(F.col("metric") == FREIGHT), "freight_outlier")


def judged_counts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The fences of price, freight and delivery days, and the value counts beside their bounds."""
    counts = value_counts(items(t), item_measures()).union(
        value_counts(delivery_frame(t), [(DAYS, "delivery_days", days_valid())])
    )
    fences = fences_of(counts, [PRICE, FREIGHT, DAYS])
    return fences, counts.join(F.broadcast(fences.select("metric", "lower_bound", "upper_bound")), "metric")


def rows_where(condition: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("valid") & condition, F.col("n"))), F.lit(0))


def iqr_summary(spark: SparkSession, source) -> DataFrame:
    """Valid, missing and invalid counts, quartiles, fences and candidates for price, freight, days."""
    fences, judged = judged_counts(tables_from(spark, source))
    outside = (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))
    candidates = judged.groupBy("metric").agg(rows_where(outside).alias("outlier_candidates"))
    return fences.join(candidates, "metric").withColumn(
        "outlier_rate_pct", F.col("outlier_candidates") * 100.0 / F.col("valid_observations")
    )


def iqr_flag_items(spark: SparkSession, source) -> DataFrame:
    """Every item row with price and freight outlier flags; no row removed."""
    return flagged_items(tables_from(spark, source))


def iqr_flag_deliveries(spark: SparkSession, source) -> DataFrame:
    """Every valid delivery with its delivery-time outlier flag; no row removed."""
    d = flagged_deliveries(tables_from(spark, source))
    return d.select("order_id", "order_delivered_customer_date", "delivery_days", "is_iqr_outlier")


def iqr_top10(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` largest flagged values of price, freight and delivery days."""
    t = tables_from(spark, source)
    fi, fd = flagged_items(t), flagged_deliveries(t)
    parts = [
        fi.filter("price_outlier").select(
            F.lit("price").alias("metric"), F.col("price").cast("double").alias("value"), "order_id", "product_id"
        ),
        fi.filter("freight_outlier").select(
            F.lit("freight").alias("metric"), F.col("freight_value").cast("double").alias("value"), "order_id", "product_id"
        ),
        fd.filter("is_iqr_outlier").select(
            F.lit("delivery_days").alias("metric"),
            F.col("delivery_days").cast("double").alias("value"),
            "order_id",
            F.lit(None).cast("string").alias("product_id"),
        ),
    ]
    return union_all([p.orderBy(F.col("value").desc(), "order_id").limit(n) for p in parts])


def iqr_sides(spark: SparkSession, source) -> DataFrame:
    """Candidates by side: high prices, low and high freights, long deliveries."""
    _, judged = judged_counts(tables_from(spark, source))
    low, high = F.col("value") < F.col("lower_bound"), F.col("value") > F.col("upper_bound")
    sides = {"price_high": (PRICE, high), "freight_low": (FREIGHT, low), "freight_high": (FREIGHT, high), "delivery_high": (DAYS, high)}
    totals = [
        F.struct(F.lit(name).alias("check_name"), rows_where((F.col("metric") == metric) & beyond).alias("candidate_count"))
        for name, (metric, beyond) in sides.items()
    ]
    return judged.agg(F.array(*totals).alias("__sides")).select(F.inline("__sides"))


def _with_estimate(t: Tables) -> DataFrame:
    return delivery_frame(t).filter(F.col("order_estimated_delivery_date").isNotNull()).withColumn(
        "days_vs_estimated", calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    )


def slowest_deliveries(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` deliveries with the longest delivery time and their days past the estimate."""
    d = _with_estimate(tables_from(spark, source))
    return d.orderBy(F.col("delivery_days").desc(), "order_id").limit(n).select(
        "order_id",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        F.col("delivery_days").cast("int"),
        F.col("days_vs_estimated").cast("int"),
    )


def daily_figures(t: Tables) -> DataFrame:
    d = _with_estimate(t).withColumn("delivered_date", F.to_date("order_delivered_customer_date"))
    return d.groupBy("delivered_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivered_date") > F.to_date("order_estimated_delivery_date")).alias("late_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("days_vs_estimated").cast("double")).alias("avg_days_vs_estimated"),
    )


def daily_deliveries(spark: SparkSession, source) -> DataFrame:
    """Per delivery date: deliveries, late by calendar date, mean days and days versus estimate."""
    return daily_figures(tables_from(spark, source)).orderBy(F.col("delivered_orders").desc(), "delivered_date")


# Delivery dates with suspiciously many deliveries, examined by default.
SUSPECT_DATES = ("2017-06-19", "2017-12-04", "2018-03-12")


def daily_deliveries_on(spark: SparkSession, source, dates=SUSPECT_DATES) -> DataFrame:
    """Daily delivery figures for the given calendar dates only."""
    wanted = [F.lit(d).cast("date") for d in dates]
    return daily_figures(tables_from(spark, source)).filter(F.col("delivered_date").isin(*wanted))


def outliers_by_delivery_date(spark: SparkSession, source) -> DataFrame:
    """Per delivery date with delivery-time outliers: their count and day range and mean."""
    d = flagged_deliveries(tables_from(spark, source)).filter("is_iqr_outlier")
    return (
        d.groupBy(F.to_date("order_delivered_customer_date").alias("delivered_date"))
        .agg(
            F.countDistinct("order_id").alias("outlier_orders"),
            F.min("delivery_days").cast("int").alias("min_delivery_days"),
            F.max("delivery_days").cast("int").alias("max_delivery_days"),
            F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        )
        .orderBy(F.col("outlier_orders").desc(), "delivered_date")
    )


def delivery_detail(spark: SparkSession, source, date: str = SUSPECT_DATES[0]) -> DataFrame:
    """Lifecycle day gaps and customer state of the orders delivered on ``date``."""
    t = tables_from(spark, source)
    o = t.shop_orders.filter(
        (F.col("order_status") == "delivered")
        & (F.to_date("order_delivered_customer_date") == F.lit(date).cast("date"))
    )
    o = o.join(customer_rows(t).select("customer_id", "customer_state"), "customer_id", "left")
    return o.select(
        "order_id",
        "customer_state",
        "order_purchase_timestamp",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        calendar_days("order_purchase_timestamp", "order_delivered_carrier_date").alias("purchase_to_carrier"),
        calendar_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("carrier_to_customer"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("purchase_to_customer"),
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delivered_vs_estimated"),
    )


def _day_stats(df: DataFrame) -> list:
    q = interpolated_quantiles(F.col("delivery_days"), [0.5, 0.9, 0.95])
    return [
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("mean_days"),
        q.alias("__q"),
        F.max("delivery_days").cast("int").alias("max_days"),
    ]


def delivery_sensitivity(spark: SparkSession, source) -> DataFrame:
    """Delivery-time statistics of all deliveries and of those that are not IQR candidates."""
    d = flagged_deliveries(tables_from(spark, source))
    out = []
    for scenario, rows in (("Original data", d), ("Excluding IQR candidates", d.filter(~F.col("is_iqr_outlier")))):
        out.append(
            rows.agg(*_day_stats(rows)).select(
                F.lit(scenario).alias("scenario"),
                "orders",
                "mean_days",
                F.col("__q")[0].alias("median_days"),
                F.col("__q")[1].alias("p90_days"),
                F.col("__q")[2].alias("p95_days"),
                "max_days",
            )
        )
    return union_all(out)


def outlier_groups(t: Tables) -> DataFrame:
    """Deliveries with an estimate, joined one-to-one to their outlier flag (keys checked unique)."""
    d = unique_key(_with_estimate(t), "order_id", "deliveries")
    flags = unique_key(flagged_deliveries(t).select("order_id", "is_iqr_outlier"), "order_id", "outlier flags")
    return d.join(flags, "order_id")


def late_by_outlier_group(spark: SparkSession, source) -> DataFrame:
    """Late rate (calendar-date rule) and delivery time of outliers versus other deliveries."""
    return late_by_group(outlier_groups(tables_from(spark, source)))


def late_by_group(g: DataFrame) -> DataFrame:
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    s = g.groupBy("is_iqr_outlier").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("mean_delivery_days"),
        interpolated_quantiles(F.col("delivery_days"), [0.5])[0].alias("median_delivery_days"),
    )
    return s.select(
        "is_iqr_outlier",
        "orders",
        "late_orders",
        (F.col("late_orders") * 100.0 / F.col("orders")).alias("late_rate_pct"),
        "mean_delivery_days",
        "median_delivery_days",
    )


def late_rule_comparison(spark: SparkSession, source) -> DataFrame:
    """Late counts by calendar date and by full timestamp, for outliers and other deliveries."""
    return late_by_rule(outlier_groups(tables_from(spark, source)))


def late_by_rule(g: DataFrame) -> DataFrame:
    by_date = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    by_ts = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    s = g.groupBy("is_iqr_outlier").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count_if(by_date).alias("late_by_date"),
        F.count_if(by_ts).alias("late_by_timestamp"),
        F.avg(F.col("delivery_days").cast("double")).alias("mean_delivery_days"),
        interpolated_quantiles(F.col("delivery_days"), [0.5])[0].alias("median_delivery_days"),
    )
    return s.select(
        "is_iqr_outlier",
        "orders",
        "late_by_date",
        "late_by_timestamp",
        (F.col("late_by_date") * 100.0 / F.col("orders")).alias("late_rate_date_pct"),
        (F.col("late_by_timestamp") * 100.0 / F.col("orders")).alias("late_rate_timestamp_pct"),
        "mean_delivery_days",
        "median_delivery_days",
    )
