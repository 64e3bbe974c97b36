"""The hand-made snapshot gives the figures worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_data import fixture_extracts
from salesmart.operators.cleaning import clean_order_lines, rejected_lines
from salesmart.operators.dimensions import build_dim_customer, build_dim_date, build_dim_product, build_fact_sales
from salesmart.plans import reports
from salesmart.plans.star import Star
from salesmart.plans.view import Slicers


@pytest.fixture(scope="module")
def extracts(spark):
    return fixture_extracts(spark)


def star_of(extracts, customer_join="sales_area", keep_missing_keys=False):
    clean = clean_order_lines(extracts, keep_missing_keys=keep_missing_keys).cache()
    dim_c, dim_p = build_dim_customer(clean).cache(), build_dim_product(clean).cache()
    fact = build_fact_sales(clean, dim_c, dim_p, customer_join)
    return Star(dim_c, dim_p, build_dim_date(clean), fact)


def test_line_measures(extracts):
    rows = {
        (r.sales_document, r.sales_document_item): r
        for r in clean_order_lines(extracts).collect()
    }
    assert sorted(rows) == [(1, 10), (1, 20), (2, 10), (3, 10), (9, 10)]
    expected = {
        (1, 10): (200.0, 20.0, 180.0, 58.0, 64.0, 3),
        (1, 20): (35.25, 0.0, 35.25, 20.44, 14.81, 0),
        (2, 10): (147.0, 0.0, 147.0, 21.32, 61.72, None),
        (3, 10): (50.0, 50.0, 0.0, 29.0, -29.0, 2),
        (9, 10): (0.0, 0.0, 0.0, 0.0, 0.0, 6),
    }
    for key, (gross, disc, amount, cost, profit, days) in expected.items():
        r = rows[key]
        assert r.gross_amount == pytest.approx(gross, abs=1e-9)
        assert r.discount_amount == pytest.approx(disc, abs=1e-9)
        assert r.amount == pytest.approx(amount, abs=1e-9)
        assert r.unit_cost == pytest.approx(cost, abs=1e-9)
        assert r.profit == pytest.approx(profit, abs=1e-9)
        assert r.shipping_days == days
    assert rows[(1, 10)].customer_name == "Acme Ltd"


def test_keys(extracts):
    star = star_of(extracts)
    keys = {(r.sales_id, r.sales_document_item): (r.customer_key, r.product_key) for r in star.fact_sales.collect()}
    assert keys == {(1, 10): (1, 1), (1, 20): (1, 2), (2, 10): (2, 1), (3, 10): (3, 2), (9, 10): (4, 1)}
    weeks = [r.week_of_year for r in star.dim_date.orderBy("full_date").collect()]
    assert weeks == [52, 7, 9, 1]


@pytest.mark.parametrize(
    "mode, keep, rows, revenue, profit, documents, margin, days",
    [
        ("sales_area", False, 5, 362.25, 111.53, 4, 30.7881, 2.75),
        ("customer_only", False, 8, 724.50, 252.06, 4, 34.7909, 2.3333),
        ("customer_only", True, 9, 734.50, 256.26, 5, 34.8890, 2.3333),
    ],
)
def test_kpis(extracts, mode, keep, rows, revenue, profit, documents, margin, days):
    star = star_of(extracts, mode, keep)
    assert star.fact_sales.count() == rows
    k = reports.kpis(star).first()
    assert k.total_revenue == pytest.approx(revenue, abs=1e-9)
    assert k.total_profit == pytest.approx(profit, abs=1e-9)
    assert k.sales_documents == documents
    assert k.profit_margin_pct == pytest.approx(margin, abs=1e-4)
    assert k.avg_shipping_days == pytest.approx(days, abs=1e-4)


def test_reports(extracts):
    star = star_of(extracts)
    by_category = [tuple(r) for r in reports.metric_breakdown(star).collect()]
    assert by_category == [("Parts", pytest.approx(327.0)), ("Electric", pytest.approx(35.25))]
    monthly = [(r.period, r.amount) for r in reports.monthly_trend(star).collect()]
    assert monthly == [
        ("Jan 2023", pytest.approx(215.25)),
        ("Feb 2023", pytest.approx(0.0)),
        ("Mar 2023", pytest.approx(0.0)),
        ("Dec 2024", pytest.approx(147.0)),
    ]
    shipping = [tuple(r) for r in reports.shipping_performance(star).collect()]
    assert shipping == [("Standard", 4.5, pytest.approx(180.0)), ("Express", 1.0, pytest.approx(35.25))]


def test_slicers(extracts):
    star = star_of(extracts)
    every_segment = Slicers.of(segments=["Enterprise", "SMB"])
    assert reports.kpis(star, every_segment).first().sales_documents == 3
    assert reports.kpis(star, Slicers()).first().sales_documents == 4
    partner = reports.kpis(star, Slicers.of(channels=["Partner"])).first()
    assert partner.total_revenue == 0.0 and partner.profit_margin_pct == 0.0
    assert reports.kpis_sliced(star, Slicers.of(channels=["Nowhere"])).count() == 0


def test_rejections(extracts):
    reasons = {r.sales_document: r.reason for r in rejected_lines(extracts).collect()}
    assert reasons == {
        4: "missing_order_date",
        5: "quantity_invalid",
        6: "price_invalid",
        7: "discount_invalid",
        8: "missing_quantity",
        10: "missing_customer",
    }


def test_keep_missing_keys_adds_only_lines_without_ids(extracts):
    strict = clean_order_lines(extracts)
    loose = clean_order_lines(extracts, keep_missing_keys=True)
    extra = loose.subtract(strict)
    assert extra.count() == 1
    assert extra.where(F.col("sold_to_customer").isNull()).count() == 1
    assert strict.subtract(loose).count() == 0
