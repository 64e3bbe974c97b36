"""Error paths: missing extracts, missing columns, empty selections."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from fixture_data import fixture_extracts, write_extracts
from salesmart import jobs
from salesmart.operators.cleaning import MissingColumnsError, clean_lines
from salesmart.plans.bundle import report_bundle
from salesmart.plans.star import Star, source_store, star_for_source
from salesmart.plans.view import Slicers
from salesmart.operators.cleaning import clean_order_lines
from salesmart.operators.dimensions import build_dim_customer, build_dim_date, build_dim_product, build_fact_sales
from salesmart.sources.extracts import MissingExtractsError, read_extracts


def test_missing_extracts_are_all_named(spark, scratch):
    ex = fixture_extracts(spark)
    ex.customers.write.parquet(f"{scratch}/erp_customers.parquet")
    with pytest.raises(MissingExtractsError) as err:
        read_extracts(spark, scratch)
    for name in ("erp_materials", "erp_orders", "erp_fulfillment"):
        assert name in str(err.value)
    assert "erp_customers" not in str(err.value)
    for job in (jobs.clean_order_lines, jobs.rejected_order_lines):
        with pytest.raises(MissingExtractsError, match="erp_materials.*erp_orders.*erp_fulfillment"):
            job(spark, scratch)


def test_missing_columns_are_all_named(spark):
    staged = spark.createDataFrame([(1, "x")], "sales_document long, extra string")
    with pytest.raises(MissingColumnsError) as err:
        clean_lines(staged)
    assert "order_date" in str(err.value) and "discount_pct" in str(err.value)
    assert "extra" not in str(err.value)


def test_empty_selection_computes_no_report(spark):
    ex = fixture_extracts(spark)
    clean = clean_order_lines(ex).cache()
    dc, dp = build_dim_customer(clean), build_dim_product(clean)
    star = Star(dc, dp, build_dim_date(clean), build_fact_sales(clean, dc, dp))
    assert report_bundle(star, Slicers.of(years=[1999])).reports == {}


def test_jobs_read_a_written_snapshot(spark, scratch):
    folder = write_extracts(fixture_extracts(spark), scratch)
    assert read_extracts(spark, folder).orders.count() == 12


def test_jobs_on_files_without_required_columns_name_them_and_publish_nothing(spark, scratch):
    folder = write_extracts(fixture_extracts(spark), scratch)
    short = spark.read.parquet(f"{folder}/erp_orders.parquet").drop("sold_to_customer", "net_unit_price").withColumn("extra", lit(1))
    short.write.parquet(f"{scratch}/short/erp_orders.parquet")
    for name in ("erp_customers", "erp_materials", "erp_fulfillment"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/short/{name}.parquet")
    for job in (jobs.joined_extracts, jobs.star_schema_refresh, jobs.kpis):
        with pytest.raises(MissingColumnsError, match="sold_to_customer.*net_unit_price"):
            job(spark, f"{scratch}/short")
    assert source_store(spark, "warehouse", f"{scratch}/short").latest() is None


def test_reports_read_the_star_that_a_refresh_published(spark, scratch):
    folder = write_extracts(fixture_extracts(spark), scratch)
    before = star_for_source(spark, folder).version
    jobs.star_schema_refresh(spark, folder)
    after = star_for_source(spark, folder).version
    assert before < after == source_store(spark, "warehouse", folder).latest()
