"""Validation of a built star.

Every check is one aggregate or anti-join producing a violation count; all
checks are always reported, and the result is saved beside the star without
touching the star itself, so a failing check never deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum
from salesmart.operators.cleaning import clean_order_lines
from salesmart.operators.typed import DELIVERIES, clean_customers, clean_materials
from salesmart.plans.star import Star
from salesmart.schemas import CUSTOMER_MEMBER, PRODUCT_MEMBER
from salesmart.sources.extracts import Extracts
from salesmart.sources.storage import TableStore, new_version


def _check(name: str, violations: DataFrame) -> DataFrame:
    """``violations`` is a one-row DataFrame with a column ``v``."""
    return violations.select(F.lit(name).alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def _rows_minus_distinct(df: DataFrame, cols: list[str]) -> DataFrame:
    # A struct with NULL fields is a value, so NULLs compare equal here.
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*cols)).alias("d"))
    return counts.select((F.col("n") - F.col("d")).alias("v"))


def _orphans(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    keys = dim.select(key).distinct()
    missing = fact.where(F.col(key).isNull()).unionByName(
        fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    )
    return missing.agg(F.count(F.lit(1)).alias("v"))


def _conflicts(master_clean: DataFrame, key: str) -> DataFrame:
    return (
        master_clean.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= 2).alias("v"))
    )


def star_checks(star: Star, clean: DataFrame, extracts: Extracts) -> DataFrame:
    """One row per check: ``check``, ``violations``, ``passed``."""
    fact = star.fact_sales
    sides = fact.select(F.lit("fact").alias("side"), "amount").unionByName(
        clean.select(F.lit("clean").alias("side"), "amount")
    )
    per_side = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("a"))
    totals = per_side.agg(
        F.coalesce(F.max(F.when(F.col("side") == "fact", F.col("n"))), F.lit(0)).alias("fn"),
        F.coalesce(F.max(F.when(F.col("side") == "clean", F.col("n"))), F.lit(0)).alias("cn"),
        F.coalesce(F.max(F.when(F.col("side") == "fact", F.col("a"))), F.lit(0.0)).alias("fa"),
        F.coalesce(F.max(F.when(F.col("side") == "clean", F.col("a"))), F.lit(0.0)).alias("ca"),
    )
    revenue_off = F.abs(F.col("fa") - F.col("ca")) > F.lit(1e-9) * F.greatest(F.abs(F.col("ca")), F.lit(1e-300))
    empty = None
    for table in star.tables().values():
        part = table.limit(1).agg(F.count(F.lit(1)).alias("n"))
        empty = part if empty is None else empty.unionByName(part)
    checks = [
        _check("dim_customer_key_unique", _rows_minus_distinct(star.dim_customer, ["customer_key"])),
        _check("dim_product_key_unique", _rows_minus_distinct(star.dim_product, ["product_key"])),
        _check("dim_date_key_unique", _rows_minus_distinct(star.dim_date, ["date_key"])),
        _check("dim_customer_grain_unique", _rows_minus_distinct(star.dim_customer, CUSTOMER_MEMBER)),
        _check("dim_product_grain_unique", _rows_minus_distinct(star.dim_product, PRODUCT_MEMBER)),
        _check("fact_orphan_customer_key", _orphans(fact, "customer_key", star.dim_customer)),
        _check("fact_orphan_product_key", _orphans(fact, "product_key", star.dim_product)),
        _check("fact_orphan_date_key", _orphans(fact, "date_key", star.dim_date)),
        _check("fact_rows_vs_clean_lines", totals.select(F.abs(F.col("fn") - F.col("cn")).alias("v"))),
        _check("fact_revenue_vs_clean_lines", totals.select(F.when(revenue_off, 1).otherwise(0).alias("v"))),
        _check("customer_master_conflicts", _conflicts(clean_customers(extracts.customers), "sold_to_customer")),
        _check("material_master_conflicts", _conflicts(clean_materials(extracts.materials), "material_id")),
        _check("empty_star_tables", empty.agg(F.count_if(F.col("n") == 0).alias("v"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


def validate_star(spark: SparkSession, store: TableStore, star: Star, extracts: Extracts) -> DataFrame:
    """Run the checks on a published star and save the results beside it."""
    # Staged anew from the current lines, so that the fact isn't compared with itself.
    lines = store.read("order_lines_latest", star.version).drop(DELIVERIES)
    clean = clean_order_lines(extracts, lines=lines)
    checks = star_checks(star, clean, extracts)
    version = new_version()
    name = f"star_validation/{star.version}"
    store.write(name, checks, version)
    return store.read(name, version)
