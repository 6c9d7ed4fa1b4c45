"""Whole-script runs: every analysis of one area as one result, one row per result row.

A report is the union of its sections, each row rendered as JSON text beside
the section name, so the whole run is one distributed job and one output
table however many analyses it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.checks import union_all
from emporia.operators.lineage import materialize
from emporia.plans import cohorts, customers, eda, marts, operations, outliers, products, quality, sales
from emporia.plans.facts import latest_reviews
from emporia.sources.tables import tables_from


def report(sections: dict[str, DataFrame]) -> DataFrame:
    """section, row_json: every row of every section."""
    return union_all(
        [
            df.select(F.lit(name).alias("section"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
            for name, df in sections.items()
        ]
    )


def _run(spark: SparkSession, source, fns) -> DataFrame:
    t = tables_from(spark, source)
    return report({fn.__name__: fn(spark, t) for fn in fns})


def quality_audit(spark: SparkSession, source) -> DataFrame:
    """All data-quality checks: keys, nulls, ranges, date order, orphans, translations, money previews."""
    q = quality
    return _run(
        spark,
        source,
        [
            q.dq_schema, q.dq_row_counts, q.dq_dup_single_keys, q.dq_dup_order_items, q.dq_dup_payments,
            q.dq_dup_review_id, q.dq_multi_review_orders, q.dq_dup_review_order, q.dq_null_profile,
            q.dq_order_status_profile, q.dq_missing_dates_by_status, q.dq_products_missing_meta,
            q.dq_product_null_pattern, q.dq_range_violations, q.dq_item_value_range, q.dq_payment_types,
            q.dq_review_scores, q.dq_date_range, q.dq_date_order_violations, q.dq_orphans,
            q.dq_blank_translation, q.dq_untranslated, q.dq_translation_coverage, q.dq_core_join_preview,
            q.dq_money_preview,
        ],
    )


def sales_report(spark: SparkSession, source) -> DataFrame:
    """KPIs, monthly and yearly trends, growth, cumulative revenue, best and worst months, consistency."""
    s = sales
    return _run(
        spark,
        source,
        [
            s.sales_kpi_summary, s.sales_delivered_orders, s.sales_monthly, s.sales_mom_revenue, s.sales_mom_orders,
            s.sales_cumulative, s.sales_best_month, s.sales_lowest_month_stable, s.sales_yearly,
            s.sales_month_contribution, s.sales_consistency,
        ],
    )


def customer_report(spark: SparkSession, source) -> DataFrame:
    """Frequency, repeat rate, top persons, geography, RFM scores, segments and their summary.

    The RFM person table is ranked once and shared by its three sections.
    """
    c = customers
    t = tables_from(spark, source)
    sections = {
        fn.__name__: fn(spark, t)
        for fn in (
            c.cust_orders, c.cust_frequency_dist, c.cust_type_counts, c.cust_repeat_rate, c.cust_revenue_by_type,
            c.cust_top20, c.cust_top20_share, c.geo_state, c.geo_city_top20, c.rfm_metrics,
        )
    }
    segmented = c.rfm_segmented(t, shared=True)
    sections["rfm_scores"] = c.scores_view(segmented)
    sections["rfm_segments"] = c.segments_view(segmented)
    sections["rfm_segment_summary"] = c.summary_view(segmented)
    sections["cust_consistency"] = c.cust_consistency(spark, t)
    return report(sections)


def product_report(spark: SparkSession, source) -> DataFrame:
    """Product KPIs, category performance, top lists, concentration and consistency."""
    p = products
    return _run(
        spark,
        source,
        [
            p.prod_kpis, p.cat_performance, p.cat_top10_revenue, p.cat_top10_units, p.cat_contribution,
            p.prod_top20_revenue, p.prod_top20_units, p.prod_top20_share, p.prod_consistency,
        ],
    )


def operations_report(spark: SparkSession, source) -> DataFrame:
    """Delivery time, on-time share, lateness, monthly and state trends, reviews by delivery status."""
    o = operations
    return _run(
        spark,
        source,
        [
            o.ops_delivery_kpis, o.ops_on_time, o.ops_late_severity, o.ops_monthly, o.ops_by_state,
            latest_reviews, o.ops_review_by_status, o.ops_consistency,
        ],
    )


def eda_report(spark: SparkSession, source) -> DataFrame:
    """The exploratory run: frame checks, profile, trends, types, categories, states, reviews, IQR audit.

    The sales frame, its monthly and category figures and the deliveries judged by outlier
    are worked out once and shared by their sections.
    """
    e, x = eda, outliers
    t = tables_from(spark, source)
    lines = materialize(e.sales_frame(t, with_category=False))
    sales_lines = materialize(e.with_categories(lines, t))
    months, categories = materialize(e.monthly(lines)), materialize(e.categories(sales_lines))
    judged = materialize(x.outlier_groups(t))
    sections = {
        "eda_validation": e.validation(sales_lines),
        "eda_profile": e.profile(sales_lines, e.amount_summary(sales_lines)),
        "eda_monthly": months,
        "eda_top5_months": e.top_months(months),
        "eda_monthly_stable": e.stable_months(months),
        "eda_customer_types": e.customer_types(lines),
        "eda_categories": categories,
        "eda_top10_categories": e.top_categories(categories),
        "eda_states": e.states(lines),
    }
    others = [
        e.eda_delivery_reviews, x.iqr_summary, x.iqr_top10, x.iqr_sides, x.slowest_deliveries, x.daily_deliveries,
        x.daily_deliveries_on, x.outliers_by_delivery_date, x.delivery_detail, x.delivery_sensitivity,
    ]
    sections |= {fn.__name__: fn(spark, t) for fn in others}
    return report(sections | {"late_by_outlier_group": x.late_by_group(judged), "late_rule_comparison": x.late_by_rule(judged)})


def cohort_retention_report(spark: SparkSession, source) -> DataFrame:
    """Cohort counts, masked retention, plain and person-weighted average retention, heat-map input."""
    c = cohorts
    return _run(
        spark,
        source,
        [
            c.cohort_counts, c.retention_matrix, c.retention_masked, c.retention_average, c.retention_weighted,
            c.retention_heatmap_data,
        ],
    )


def dashboard_report(spark: SparkSession, source) -> DataFrame:
    """The dashboard panels without slicers and the KPI reconciliation."""
    m = marts
    return _run(
        spark,
        source,
        [
            m.dashboard_kpis, m.dashboard_monthly, m.dashboard_top10_states, m.dashboard_top10_categories,
            m.dashboard_delivery, m.kpi_reconciliation,
        ],
    )
