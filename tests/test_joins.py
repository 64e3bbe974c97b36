"""The shuffle and salted join paths give the same rows as broadcasting."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import same_rows
from salesmart.operators.cleaning import clean_order_lines
from salesmart.operators.dimensions import build_dim_customer, build_dim_product, build_fact_sales
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, frequent_values, sized_join
from salesmart.sources.extracts import read_extracts

# Never broadcast; salt every value on at least 2 % of the rows over 4 buckets.
SHUFFLED = JoinPolicy(broadcast_max_bytes=0, hot_share=0.02, salt_buckets=4)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_frequent_values_find_the_hot_customer(spark, sf_small):
    orders = read_extracts(spark, sf_small, ["erp_orders"]).orders
    top = orders.groupBy("sold_to_customer").count().orderBy(F.desc("count")).first()[0]
    assert top in frequent_values(orders, "sold_to_customer", 0.02)


def test_salted_pipeline_equals_broadcast_pipeline(spark, sf_small):
    extracts = read_extracts(spark, sf_small)
    broadcast_clean = clean_order_lines(extracts)
    salted_clean = clean_order_lines(extracts, policy=SHUFFLED)
    assert same_rows(rows(broadcast_clean), rows(salted_clean))

    clean = broadcast_clean.cache()
    dim_c, dim_p = build_dim_customer(clean).cache(), build_dim_product(clean).cache()
    for mode in ("sales_area", "customer_only"):
        expected = build_fact_sales(clean, dim_c, dim_p, mode)
        salted = build_fact_sales(clean, dim_c, dim_p, mode, policy=SHUFFLED)
        assert same_rows(rows(expected), rows(salted)), mode


def test_salted_join_keeps_unmatched_and_null_keys(spark):
    # Made-up rows: one hot key, a key without partner and a NULL key.
    large = spark.createDataFrame([("h", i) for i in range(50)] + [("x", 1), (None, 2)], "k string, i int")
    small = spark.createDataFrame([("h", "H1"), ("h", "H2"), ("y", "Y")], "k string, v string")
    joined = sized_join(large, small, ["k"], "left", skew_column="k", spread_by=["i"], policy=SHUFFLED)
    got = sorted(rows(joined), key=str)
    expected = sorted(
        [("h", i, v) for i in range(50) for v in ("H1", "H2")] + [("x", 1, None), (None, 2, None)], key=str
    )
    assert got == expected


def test_rows_with_a_hot_null_key_are_spread_and_kept(spark):
    # Made-up rows: most have no key.
    large = spark.createDataFrame([(None, i) for i in range(60)] + [("x", 1)], "k string, i int")
    small = spark.createDataFrame([(None, "N"), ("x", "X")], "k string, v string")
    for null_safe, value in ((False, None), (True, "N")):
        joined = sized_join(large, small, ["k"], skew_column="k", spread_by=["i"], null_safe=null_safe, policy=SHUFFLED)
        assert sorted(rows(joined), key=str) == sorted([(None, i, value) for i in range(60)] + [("x", 1, "X")], key=str)
        assert "_salt" in joined._jdf.queryExecution().executedPlan().toString()


def test_a_side_that_would_crowd_the_driver_is_not_broadcast(spark):
    large, small = spark.range(10).withColumnRenamed("id", "k"), spark.range(5).selectExpr("id AS k", "id AS v")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [sized_join(large, small, ["k"], small_bytes=mb << 20)._jdf.queryExecution().executedPlan().toString() for mb in (30, 50)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_a_side_over_the_limit_is_not_broadcast_for_its_small_files(spark):
    lines = spark.range(50).withColumnRenamed("id", "k")
    members = spark.range(20).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    for skew_column in (None, "k"):
        joined = sized_join(lines, members, ["k"], skew_column=skew_column, small_bytes=DEFAULT_POLICY.broadcast_max_bytes + 1)
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert {(r.k, r.twice) for r in joined.collect()} == {(k, 2 * k if k < 20 else None) for k in range(50)}
