"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, normalised, same_rows, spark_rows
from salesmart import jobs
from salesmart.reference_sql import available, reference_sql
from salesmart.streaming import jobs as stream_jobs


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


# Queries whose results depend on the odd tables' nulls, repeats and repeated keys.
ODD_QUERIES = [
    "order_rows_typed",
    "customer_master_clean",
    "material_master_clean",
    "fulfillment_latest",
    "order_lines_latest",
    "joined_extracts",
    "clean_order_lines",
    "clean_order_lines_keep_missing_keys",
    "rejected_order_lines",
    "duplicate_order_rows",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    "kpis",
    "kpis_customer_only",
    "slicer_options",
    "case_variant_codes",
    "unknown_reference_lines",
    "fulfillment_coverage",
    "customer_master_conflicts",
    "top_customers",
    "shipping_performance",
    "customer_master_history",
    "star_with_master_history",
    "star_master_change_refresh",
    "revenue_restatements",
    "materials_bought_together",
    "star_refresh_from_staging",
]


def check(spark, source_dir: str, name: str) -> None:
    cols, expected = duckdb_rows(source_dir, reference_sql(name))
    df = job(name)(spark, source_dir)
    assert df.columns == cols
    actual = spark_rows(df)
    assert same_rows(expected, actual), diff(normalised(expected), normalised(actual))


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf_small, name):
    check(spark, sf_small, name)
