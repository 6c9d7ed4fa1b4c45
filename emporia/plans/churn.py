"""Learning from past purchases which customers will stop buying.

For a cut-off date, a customer has churned who buys nothing in the three months after
it.  The model learns from earlier cut-offs whose three months had passed by then, and
scores every customer known at the given one.

All cut-offs are summed up in one pass over the purchases, with one row per person
exchanged.  For learning, persons that look alike are counted together, so the rows that the
regression reads again and again do not grow with the number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.lineage import materialize
from emporia.plans.facts import delivered_person_orders, item_totals
from emporia.sources.store import default_base, mark_complete, new_run_folder, write_snapshot
from emporia.sources.tables import Tables, tables_from

CUTOFF = dt.datetime(2018, 4, 1)
PERIOD = 3  # months in which a customer has to buy again
FEATURES = ["weeks", "weeks_squared", "more_orders", "repeated", "value"]


def months_before(day: dt.datetime, months: int) -> dt.datetime:
    """The same day of an earlier month, or the last day of a shorter month."""
    index = day.year * 12 + day.month - 1 - months
    first = day.replace(year=index // 12, month=index % 12 + 1, day=1)
    length = ((first + dt.timedelta(days=31)).replace(day=1) - first).days
    return first.replace(day=min(day.day, length))


def customer_history(t: Tables, cutoffs: list[dt.datetime]) -> DataFrame:
    """Per cut-off and person with an earlier purchase: what is known of the person then, and whether they churned.

    ``period`` is the position in ``cutoffs``.  Nothing dated at or after a cut-off enters its figures
    except ``churned``.
    """
    orders = delivered_person_orders(t).select("order_id", "customer_unique_id", F.col("order_purchase_timestamp").alias("at"))
    purchases = orders.join(item_totals(t).select("order_id", "item_cents"), "order_id", "left")

    def then(cutoff: dt.datetime) -> Column:
        start, end = (F.lit(d.isoformat(sep=" ")).cast("timestamp_ntz") for d in (cutoff, months_before(cutoff, -PERIOD)))
        known = F.col("at") < start
        return F.struct(
            F.count_if(known).alias("orders"),
            F.datediff(start, F.max(F.when(known, F.col("at")))).alias("days"),
            F.sum(F.when(known, F.col("item_cents"))).alias("cents"),
            (F.count_if((F.col("at") >= start) & (F.col("at") < end)) == 0).alias("churned"),
        )

    persons = purchases.groupBy("customer_unique_id").agg(F.array(*map(then, cutoffs)).alias("history"))
    return persons.select("customer_unique_id", F.posexplode("history").alias("period", "then")).select("customer_unique_id", "period", "then.*").where("orders > 0")


def with_features(history: DataFrame) -> DataFrame:
    """Inputs of the model: weeks since the last order, number of orders and their mean value on a logarithmic scale."""
    weeks = F.floor(F.col("days") / 7).cast("double")
    mean = F.coalesce(F.col("cents"), F.lit(0)) / F.col("orders") / 100
    return history.withColumns(
        {
            "weeks": weeks,
            "weeks_squared": weeks * weeks / 52,
            "more_orders": F.round(F.log2("orders"), 1),
            "repeated": (F.col("orders") > 1).cast("double"),
            "value": F.round(F.log2(1 + F.greatest(mean, F.lit(0.0)))),
        }
    )


def fit_churn_model(history: DataFrame) -> PipelineModel:
    """A logistic regression of ``churned`` on the features of ``history``.

    One invented customer of each outcome is added, so that a young shop without any outcome yet gets a model too.
    """
    alike = with_features(history).groupBy(*FEATURES, F.col("churned").cast("double").alias("churned")).agg(F.count(F.lit(1)).cast("double").alias("persons"))
    invented = history.sparkSession.createDataFrame([(0.0,) * len(FEATURES) + (o, 1.0) for o in (0.0, 1.0)], alike.schema)
    regression = LogisticRegression(featuresCol="features", labelCol="churned", weightCol="persons", regParam=1e-5, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(materialize(alike.unionByName(invented)))


def score_customers(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Per person of ``history`` the probability of churn."""
    scored = model.transform(with_features(history))
    return scored.select("customer_unique_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))


def log_loss(churned: Column, probability: Column) -> Column:
    """Mean log loss, an aggregate; probabilities are kept a millionth away from 0 and 1."""
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), probability))
    return F.avg(-F.log(F.when(churned, p).otherwise(1 - p)))


def customer_churn_model(spark: SparkSession, source, cutoff: dt.datetime = CUTOFF, periods: int = 3, target: str | None = None) -> DataFrame:
    """Every customer known at ``cutoff``: whether they bought nothing in the next three months, and the learnt probability of that.

    The model learns from the ``periods`` cut-offs three, six, ... months earlier.  It is
    stored with its quality in a new run under ``target`` (default: ``emporia_churn`` in
    the warehouse folder): ``model`` can be loaded as a PipelineModel; ``quality`` holds the log loss on
    the scored period, beside that of giving all the last known churned share.
    """
    cutoffs = [months_before(cutoff, PERIOD * i) for i in range(periods + 1)]
    history = materialize(customer_history(tables_from(spark, source), cutoffs))
    model = fit_churn_model(history.where("period > 0"))
    scored = materialize(score_customers(model, history.where("period = 0")))
    share = history.where("period = 1").agg(F.avg(F.col("churned").cast("double")).alias("share"))
    quality = scored.crossJoin(F.broadcast(share)).agg(
        F.count(F.lit(1)).alias("customers"),
        log_loss(F.col("churned"), F.col("churn_probability")).alias("log_loss"),
        log_loss(F.col("churned"), F.col("share")).alias("log_loss_of_share"),
    )
    run = new_run_folder(target or default_base(spark, "emporia_churn"))
    model.write().save(f"{run}/model")
    write_snapshot(quality, f"{run}/quality")
    mark_complete(spark, run)
    return scored
