"""Physical plans have the shape the library is designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart.operators.cleaning import clean_order_lines
from salesmart.plans import reports
from salesmart.plans.star import star_for_source
from salesmart.plans.view import Slicers, rollup
from salesmart.sources.extracts import read_extracts


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark, sf_small):
    return star_for_source(spark, sf_small)


def test_no_cartesian_products_or_python_functions(spark, sf_small, star):
    for df in (
        clean_order_lines(read_extracts(spark, sf_small)),
        reports.kpis(star),
        reports.top_customers(star),
        reports.order_details(star, Slicers.of(segments=["Key Account"])),
    ):
        text = plan(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_year_slicer_prunes_fact_partitions(star):
    text = plan(reports.kpis(star, Slicers.of(years=[2024])))
    scans = [line for line in text.splitlines() if line.startswith("PartitionFilters:") and "order_year" in line]
    assert scans and all("2024" in line for line in scans)


def test_reports_aggregate_before_joining_dimensions(star):
    text = plan(rollup(star, ["customer_segment"], sums=("amount",)))
    first_join = text.find("Join")
    partial = text.find("partial_", first_join)
    assert first_join != -1 and partial != -1


def test_typing_reads_only_needed_columns(spark, sf_small):
    df = read_extracts(spark, sf_small, ["erp_orders"]).orders.where("sales_document_item IS NULL").select("sales_document")
    text = plan(df)
    assert "ReadSchema: struct<sales_document:bigint,sales_document_item:bigint>" in text
    assert "PushedFilters: [IsNull(sales_document_item)]" in text
