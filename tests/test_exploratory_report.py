"""The exploratory report works its sales frame out once, and its sections equal the single analyses."""

from __future__ import annotations

import json

from emporia.plans import eda, outliers, reports
from tests.fixtures import small_tables


def test_sections_share_the_sales_frame(spark, monkeypatch):
    made = []
    whole = eda.delivered_item_lines
    monkeypatch.setattr(eda, "delivered_item_lines", lambda *args: made.append(args) or whole(*args))
    tables = small_tables(spark)
    rows = reports.eda_report(spark, tables).collect()
    assert len(made) == 1
    for analysis in (eda.eda_validation, eda.eda_monthly_stable, eda.eda_top10_categories, outliers.late_rule_comparison):
        expected = sorted(json.dumps(json.loads(r), sort_keys=True) for r in analysis(spark, tables).toJSON().collect())
        assert sorted(json.dumps(json.loads(r.row_json), sort_keys=True) for r in rows if r.section == analysis.__name__) == expected
