"""The star is built with few moves of its rows, and equals one built step by step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from salesmart.operators.cleaning import clean_order_lines
from salesmart.operators.dimensions import build_dim_customer, build_dim_product, build_fact_sales
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy
from salesmart.operators.typed import latest_order_lines, type_orders
from salesmart.plans.reports import kpis, top_customers
from salesmart.plans.star import fact_columns, star_for_source, write_star
from salesmart.sources.extracts import read_extracts
from salesmart.sources.storage import TableStore, new_version


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_lines_are_moved_once(spark, sf_small):
    lines = latest_order_lines(type_orders(read_extracts(spark, sf_small).orders))
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, JoinPolicy(broadcast_max_bytes=0, hot_share=0.02, salt_buckets=4)])
def test_star_equals_its_steps(spark, sf_small, scratch, policy):
    extracts = read_extracts(spark, sf_small)
    # Made-up second versions of masters and deliveries, and a customer and a material that no master knows.
    extracts = extracts.replace(
        customers=extracts.customers.where("sold_to_customer NOT LIKE '%7'").unionByName(extracts.customers.withColumn("customer_city", F.lit("Elsewhere"))),
        materials=extracts.materials.where("material_id NOT LIKE '%7'").unionByName(extracts.materials.where("material_id LIKE '%3'").withColumn("brand", F.lit(None).cast("string"))),
        fulfillment=extracts.fulfillment.unionByName(extracts.fulfillment.where("sales_document % 5 = 0").withColumn("plant", F.lit("P999"))),
    )
    clean = clean_order_lines(extracts).cache()
    dim_customer, dim_product = build_dim_customer(clean).cache(), build_dim_product(clean).cache()
    star = write_star(TableStore(spark, scratch), extracts, new_version(), policy=policy)
    assert same_rows(rows(star.dim_customer), rows(dim_customer))
    assert same_rows(rows(star.dim_product), rows(dim_product))
    assert same_rows(rows(fact_columns(star.fact_sales)), rows(build_fact_sales(clean, dim_customer, dim_product)))
    stored = TableStore(spark, scratch).read("clean_order_lines", star.version).select(*clean.columns)
    assert same_rows(rows(stored), rows(clean))


def test_master_attributes_are_stored_in_the_dimensions_alone(spark, sf_small, scratch):
    store = TableStore(spark, scratch)
    star = write_star(store, read_extracts(spark, sf_small), new_version())
    stored = [spark.read.parquet(store.table_path(name, star.version)) for name in ("clean_order_lines", "fact_sales")]
    assert stored[0].count() == 1
    assert not {"customer_name", "material_description"} & {c for df in stored for c in df.columns}
    assert store.read("clean_order_lines", star.version).where("customer_name IS NOT NULL").count() > 1


@pytest.mark.parametrize("report", [kpis, top_customers])
def test_no_totals_move_with_each_document(spark, sf_small, report):
    plan = report(star_for_source(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    by_document = [line for line in plan.splitlines() if "Aggregate(keys=" in line and "sales_id#" in line.split("functions=")[0]]
    assert by_document and not any("sum(" in line for line in by_document)
