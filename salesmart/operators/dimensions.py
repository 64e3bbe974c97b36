"""Dimension and fact builders of the sales star.

Dimensions are built from the clean lines, not from the masters: a customer
or material without a valid sale has no member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key, day_name, iso_week, month_name
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, sized_join
from salesmart.operators.keys import append_keys, dense_keys
from salesmart.schemas import CUSTOMER_MEMBER, FACT_COLUMNS, LINE_KEY, PRODUCT_MEMBER

CUSTOMER_JOIN_MODES = ("sales_area", "customer_only")


def build_dim_customer(clean: DataFrame) -> DataFrame:
    """One member per customer, sales organization and channel combination, keyed densely."""
    members = clean.select(*CUSTOMER_MEMBER).distinct()
    return dense_keys(members, CUSTOMER_MEMBER, "customer_key")


def build_dim_product(clean: DataFrame) -> DataFrame:
    """One member per distinct material version sold on a clean line, keyed densely."""
    members = clean.select(*PRODUCT_MEMBER).distinct()
    return dense_keys(members, PRODUCT_MEMBER, "product_key")


def build_dim_date(clean: DataFrame) -> DataFrame:
    """One row per order date seen on clean lines, with calendar attributes."""
    days = clean.select(F.col("order_date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        iso_week(d).alias("week_of_year"),
    )


def merge_dim_customer(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Refresh the customer dimension without renumbering existing members."""
    return append_keys(existing, clean.select(*CUSTOMER_MEMBER), CUSTOMER_MEMBER, "customer_key")


def merge_dim_product(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Refresh the product dimension without renumbering existing members."""
    return append_keys(existing, clean.select(*PRODUCT_MEMBER), PRODUCT_MEMBER, "product_key")


def sold_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of the customers of order lines, for each sales area they bought in."""
    areas = lines.select("sold_to_customer", "sales_organization", "distribution_channel").distinct()
    return sized_join(areas, customers, ["sold_to_customer"]).select(*CUSTOMER_MEMBER)


def sold_products(lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Every version of the materials of order lines."""
    return sized_join(lines.select("material_id").distinct(), materials, ["material_id"]).select(*PRODUCT_MEMBER)


FACT_RENAMES = {
    "sales_document": "sales_id",
    "shipping_condition": "shipping_mode",
    "order_quantity": "quantity",
    "net_unit_price": "unit_price",
}


def fact_projection(df: DataFrame) -> DataFrame:
    """The fact's 23 columns from a keyed clean line."""
    renamed = df.select(*[F.col(c).alias(FACT_RENAMES.get(c, c)) for c in df.columns])
    return renamed.select(*FACT_COLUMNS)


def key_lines(
    clean: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Clean lines with ``customer_key`` and ``product_key`` attached.

    ``sales_area`` matches a line to the customer member equal on all eight
    customer columns and the product member equal on all six product columns
    (NULLs equal), so every line finds exactly one of each.
    ``customer_only`` matches on the customer number and material id alone,
    pairing a line with every member of its customer and material; it
    repeats lines and inflates sums; it is kept to reproduce figures computed
    that way.
    """
    if customer_join not in CUSTOMER_JOIN_MODES:
        raise ValueError(f"customer_join must be one of {CUSTOMER_JOIN_MODES}")
    if customer_join == "sales_area":
        customer_keys, customer_on = dim_customer.select("customer_key", *CUSTOMER_MEMBER), CUSTOMER_MEMBER
        product_keys, product_on = dim_product.select("product_key", *PRODUCT_MEMBER), PRODUCT_MEMBER
    else:
        customer_keys, customer_on = dim_customer.select("customer_key", "sold_to_customer"), ["sold_to_customer"]
        product_keys, product_on = dim_product.select("product_key", "material_id"), ["material_id"]
    keyed = sized_join(
        clean,
        customer_keys,
        customer_on,
        "left",
        null_safe=True,
        skew_column="sold_to_customer",
        skew_probe=clean.select("sold_to_customer"),
        spread_by=LINE_KEY,
        policy=policy,
    )
    return sized_join(
        keyed,
        product_keys,
        product_on,
        "left",
        null_safe=True,
        skew_column="material_id",
        skew_probe=clean.select("material_id"),
        spread_by=LINE_KEY,
        policy=policy,
    )


def build_fact_sales(
    clean: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The sales fact: one row per clean line (``sales_area``) with surrogate keys."""
    return fact_projection(key_lines(clean, dim_customer, dim_product, customer_join, policy))
