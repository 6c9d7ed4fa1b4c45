"""Churn: outcomes by hand, nothing from after the cut-off, and a model better than the known share."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from emporia.plans import churn
from emporia.sources.store import latest_run_folder, read_current
from emporia.sources.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.fixtures import small_tables


def test_months_before():
    assert churn.months_before(dt.datetime(2018, 5, 31), 3) == dt.datetime(2018, 2, 28)
    assert churn.months_before(dt.datetime(2018, 1, 1), 3) == dt.datetime(2017, 10, 1)
    assert churn.months_before(dt.datetime(2017, 11, 30), -3) == dt.datetime(2018, 2, 28)


def test_outcomes_by_hand(spark, scratch_dir):
    scored = churn.customer_churn_model(spark, small_tables(spark), dt.datetime(2017, 2, 1), target=scratch_dir).collect()
    # u1 buys again in February, u2's later order is only shipped, u3 is not known yet.
    assert {r.customer_unique_id: r.churned for r in scored} == {"u1": False, "u2": True}
    assert all(0 <= r.churn_probability <= 1 for r in scored)


def test_beats_the_known_share_and_is_stored(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.1"))
    scored = churn.customer_churn_model(spark, t, target=scratch_dir)
    quality = read_current(spark, scratch_dir, "quality").first()
    assert quality.customers == scored.count() > 1000
    assert quality.log_loss < 0.95 * quality.log_loss_of_share
    model = PipelineModel.load(f"{latest_run_folder(spark, scratch_dir)}/model")
    history = churn.customer_history(t, [churn.CUTOFF])
    again = churn.score_customers(model, history).select("customer_unique_id", F.round("churn_probability", 9))
    assert again.exceptAll(scored.select("customer_unique_id", F.round("churn_probability", 9))).count() == 0


def test_later_purchases_change_outcomes_only(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.01"))
    cut = F.lit(churn.CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    past = Tables(**{**dict(t.items()), "shop_orders": t.shop_orders.where(F.col("order_purchase_timestamp") < cut)})
    both = [churn.customer_churn_model(spark, x, target=scratch_dir).select("customer_unique_id", F.round("churn_probability", 9)) for x in (t, past)]
    assert both[0].exceptAll(both[1]).count() == 0 and both[0].count() == both[1].count()
