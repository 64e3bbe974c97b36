"""Rejections are found from the columns that the rules read."""

from __future__ import annotations

from salesmart.operators.cleaning import rejected_lines
from salesmart.sources.extracts import read_extracts


def test_only_columns_that_are_judged_are_moved(spark, sf_small):
    rejected = rejected_lines(read_extracts(spark, sf_small))
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "order_quantity" in plan
    assert "company_code" not in plan and "incoterms" not in plan
