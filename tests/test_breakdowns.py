"""The main chart's breakdown for every metric and dimension it offers."""

from __future__ import annotations

import itertools

import pytest

from compare import duckdb_rows, same_rows, spark_rows
from salesmart.plans import reports
from salesmart.plans.star import star_for_source
from salesmart.reference_sql import compose

COMBINATIONS = list(itertools.product(reports.METRICS, reports.DIMENSIONS))


@pytest.fixture(scope="module")
def star(spark, odd):
    return star_for_source(spark, odd)


@pytest.mark.parametrize("metric, dimension", COMBINATIONS)
def test_breakdown_matches_sql(spark, odd, star, metric, dimension):
    sql = compose(
        f"""-- needs: sales_view
        SELECT {dimension}, EXACT_SUM({metric}) AS {metric} FROM sales_view WHERE {dimension} IS NOT NULL
        GROUP BY 1 ORDER BY {metric} DESC, {dimension} LIMIT 5"""
    )
    cols, expected = duckdb_rows(odd, sql)
    df = reports.metric_breakdown(star, metric, dimension, n=5)
    assert df.columns == cols
    actual = spark_rows(df)
    assert same_rows(expected, actual)
    assert [r[0] for r in actual] == [r[0] for r in expected]


def test_breakdown_rejects_unknown_choices(star):
    with pytest.raises(ValueError):
        reports.metric_breakdown(star, "margin", "brand")
    with pytest.raises(ValueError):
        reports.metric_breakdown(star, "amount", "plant")
    with pytest.raises(ValueError):
        reports.metric_breakdown(star, "amount", "brand", n=0)
