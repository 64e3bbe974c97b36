"""Streaming jobs end in the batch result, whatever the batch boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from salesmart.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def split_source(spark, sf_small):
    """The sf0.001 extracts with orders and fulfillment split into several export files."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("erp_customers", "erp_materials", "erp_customer_exports", "erp_material_exports"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in ("erp_orders", "erp_fulfillment"):
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        df.repartitionByRange(5, "extracted_at").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_restarted_stream_repeats_nothing(spark, split_source):
    first = stream_jobs.stream_daily_revenue(spark, split_source, max_files_per_trigger=2)
    again = stream_jobs.stream_daily_revenue(spark, split_source, max_files_per_trigger=2)
    assert same_rows(spark_rows(first), spark_rows(again))
    assert first.agg(F.sum("lines")).first()[0] == again.agg(F.sum("lines")).first()[0]
