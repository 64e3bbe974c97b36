"""Approximate reports stay within their error bounds; the bundle matches the single reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesmart.plans import reports
from salesmart.plans.bundle import report_bundle
from salesmart.plans.star import star_for_source
from salesmart.plans.view import rollup, sliced_fact


@pytest.fixture(scope="module")
def star(spark, odd):
    return star_for_source(spark, odd)


def test_approx_documents_within_five_percent(star):
    exact = {(r.year, r.month): r.sales_documents for r in reports.documents_by_month(star).collect()}
    approx = {(r.year, r.month): r.approx_documents for r in reports.approx_documents_by_month(star).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_customers_within_five_percent(star):
    view = rollup(star, ["product_category", "sold_to_customer"])
    exact = {r[0]: r[1] for r in view.groupBy("product_category").count().collect()}
    approx = {r.product_category: r.approx_customers for r in reports.approx_customers_by_category(star).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_tolerance(star):
    fact = sliced_fact(star).where(F.col("shipping_mode").isNotNull())
    amounts = {}
    for r in fact.select("shipping_mode", "amount").collect():
        amounts.setdefault(r.shipping_mode, []).append(r.amount)
    for r in reports.approx_amount_quantiles(star).collect():
        values = sorted(amounts[r.shipping_mode])
        n = len(values)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(star):
    lines = rollup(star, ["material_id"])
    total = sliced_fact(star).count()
    counts = {r.material_id: r.lines for r in lines.collect()}
    got = {r.material_id: r.approx_lines for r in reports.approx_top_materials(star).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[m] >= 0.009 * total and abs(got[m] - counts[m]) <= 0.001 * total for m in got)


def test_bundle_matches_single_reports(star):
    bundle = report_bundle(star)
    assert [tuple(r) for r in bundle.reports["kpis"].collect()] == [tuple(r) for r in reports.kpis(star).collect()]
    assert bundle.reports["details"].count() == star.fact_sales.count()
    assert bundle.as_rows().where(F.col("report") == "segment_mix").count() == reports.revenue_mix(star, "customer_segment").count()


def test_sliced_bundle_matches_sliced_reports(star):
    from salesmart.plans.view import Slicers

    slicers = Slicers.of(years=[2024], channels=["Web Shop", "Field Sales"])
    bundle = report_bundle(star, slicers)
    assert [tuple(r) for r in bundle.reports["kpis"].collect()] == [tuple(r) for r in reports.kpis(star, slicers).collect()]
    assert bundle.reports["details"].count() == reports.order_details(star, slicers).count()


def test_empty_selection_gives_no_chart_rows(spark, odd):
    from salesmart import jobs
    from salesmart.plans.view import Slicers

    assert jobs.filtered_dashboard_charts(spark, odd, Slicers.of(years=[1900])).count() == 0
    assert jobs.segment_mix(spark, odd, slicers=Slicers.of(years=[1900])).count() == 0
