"""The denormalised sales view, report slicers and star roll-ups.

Reports never widen the whole fact when they do not have to.  A slicer on a
dimension attribute becomes a semi-join of the fact with the matching keys
(the year slicer also prunes the fact's year partitions), and a report grouped
by dimension attributes first aggregates the fact by the foreign keys it
needs, which map-side combining shrinks to at most one row per key and task,
and only then joins the dimensions.  A customer holding a large share of all
lines is thus reduced before any shuffle and never skews a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import finish_exact, fraction_partial, whole_partial
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, sized_join
from salesmart.plans.star import Star
from salesmart.schemas import CUSTOMER_MEMBER, DIM_DATE, FACT_COLUMNS, FACT_PARTITION, PRODUCT_MEMBER

CUSTOMER_ATTRIBUTES = [
    "sold_to_customer",
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_group",
    "sales_organization_customer",
    "distribution_channel_customer",
]
PRODUCT_ATTRIBUTES = list(PRODUCT_MEMBER)
DATE_ATTRIBUTES = [c for c in DIM_DATE.fieldNames() if c != "date_key"]
VIEW_COLUMNS = FACT_COLUMNS + CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES + DATE_ATTRIBUTES


@dataclass(frozen=True)
class Slicers:
    """The four report slicers; an empty list filters nothing.

    A row stays when its year, product category, customer segment and (the
    fact's) distribution channel each equal a listed value exactly; NULL never
    matches.  Selecting every offered value thus drops rows with a NULL there,
    while an empty list keeps them.
    """

    years: tuple[int, ...] = field(default_factory=tuple)
    categories: tuple[str, ...] = field(default_factory=tuple)
    segments: tuple[str, ...] = field(default_factory=tuple)
    channels: tuple[str, ...] = field(default_factory=tuple)

    @classmethod
    def of(cls, years=None, categories=None, segments=None, channels=None) -> "Slicers":
        return cls(tuple(years or ()), tuple(categories or ()), tuple(segments or ()), tuple(channels or ()))

    def is_empty(self) -> bool:
        return not (self.years or self.categories or self.segments or self.channels)


NO_SLICERS = Slicers()


def customer_dimension(star: Star) -> DataFrame:
    """dim_customer with its sales-area columns renamed so the fact's own keep the plain names."""
    return star.dim_customer.select(
        "customer_key",
        *[c for c in CUSTOMER_MEMBER if c not in ("sales_organization", "distribution_channel")],
        F.col("sales_organization").alias("sales_organization_customer"),
        F.col("distribution_channel").alias("distribution_channel_customer"),
    )


def sliced_fact(star: Star, slicers: Slicers = NO_SLICERS, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fact rows that pass the slicers, with the fact's columns only."""
    fact = star.fact_sales
    if slicers.years:
        years = [int(y) for y in slicers.years]
        if FACT_PARTITION in fact.columns:
            fact = fact.where(F.col(FACT_PARTITION).isin(years))
        # The date dimension has one row per day, so its size is bounded.
        days = star.dim_date.where(F.col("year").isin(years)).select("date_key")
        fact = fact.join(F.broadcast(days), "date_key", "left_semi")
    if slicers.channels:
        fact = fact.where(F.col("distribution_channel").isin(list(slicers.channels)))
    if slicers.categories:
        keys = star.dim_product.where(F.col("product_category").isin(list(slicers.categories))).select("product_key")
        fact = sized_join(fact, keys, ["product_key"], "left_semi", small_bytes=star.size_of("dim_product"), policy=policy)
    if slicers.segments:
        keys = star.dim_customer.where(F.col("customer_segment").isin(list(slicers.segments))).select("customer_key")
        fact = sized_join(fact, keys, ["customer_key"], "left_semi", small_bytes=star.size_of("dim_customer"), policy=policy)
    return fact.select(*FACT_COLUMNS)


def sales_view(star: Star, slicers: Slicers = NO_SLICERS, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every (sliced) fact row with its customer, product and date attributes.

    Keys without a dimension row give NULLs.  The dimensions join on their
    unique surrogate keys; large ones are shuffled with the frequent keys
    salted, the date dimension is always small enough to broadcast.
    """
    fact = sliced_fact(star, slicers, policy)
    view = sized_join(
        fact,
        customer_dimension(star),
        ["customer_key"],
        "left",
        skew_column="customer_key",
        small_bytes=star.size_of("dim_customer"),
        policy=policy,
    )
    view = sized_join(
        view,
        star.dim_product,
        ["product_key"],
        "left",
        skew_column="product_key",
        small_bytes=star.size_of("dim_product"),
        policy=policy,
    )
    view = view.join(F.broadcast(star.dim_date), "date_key", "left")
    return view.select(*VIEW_COLUMNS)


def _source_of(column: str) -> str:
    if column in CUSTOMER_ATTRIBUTES:
        return "customer"
    if column in PRODUCT_ATTRIBUTES:
        return "product"
    if column in DATE_ATTRIBUTES:
        return "date"
    if column in FACT_COLUMNS:
        return "fact"
    raise ValueError(f"Unknown view column: {column}")


def rollup(
    star: Star,
    by: list[str],
    *,
    slicers: Slicers = NO_SLICERS,
    sums: tuple[str, ...] = (),
    documents: bool = False,
    shipping: bool = False,
    date_range: bool = False,
    drop_null_keys: bool = True,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate the sliced view by ``by`` without widening every fact row.

    Output columns: ``by``; one exact double total per column in ``sums``
    (named like the column); ``lines``; with ``documents`` the distinct
    ``sales_documents``; with ``shipping`` ``avg_shipping_days`` (mean of the
    non-NULL days); with ``date_range`` ``first_order_date`` and
    ``last_order_date``.  Rows whose ``by`` values are NULL are left out
    unless ``drop_null_keys`` is false.
    """
    sources = {c: _source_of(c) for c in by}
    needed = {s for s in sources.values() if s != "fact"}
    if date_range:
        needed.add("date")
    fact_keys = [c for c in by if sources[c] == "fact"]
    fact_keys += [k for s, k in (("customer", "customer_key"), ("product", "product_key"), ("date", "date_key")) if s in needed]

    def widened(pre: DataFrame) -> DataFrame:
        if "customer" in needed:
            pre = sized_join(pre, customer_dimension(star), ["customer_key"], "left", small_bytes=star.size_of("dim_customer"), policy=policy)
        if "product" in needed:
            pre = sized_join(pre, star.dim_product, ["product_key"], "left", small_bytes=star.size_of("dim_product"), policy=policy)
        if "date" in needed:
            pre = pre.join(F.broadcast(star.dim_date), "date_key", "left")
        if drop_null_keys:
            for c in by:
                pre = pre.where(F.col(c).isNotNull())
        return pre

    aggs = [F.count(F.lit(1)).alias("_lines")]
    for s in sums:
        aggs += [whole_partial(s).alias(f"_p_{s}"), fraction_partial(s).alias(f"_f_{s}")]
    if shipping:
        aggs += [F.sum("shipping_days").cast("long").alias("_sd_sum"), F.count("shipping_days").alias("_sd_n")]
    fact = sliced_fact(star, slicers, policy)
    pre = widened(fact.groupBy(*fact_keys).agg(*aggs))

    final = [F.sum("_lines").alias("lines")]
    for s in sums:
        final.append(finish_exact(f"_p_{s}", f"_f_{s}").alias(s))
    if shipping:
        final.append(F.try_divide(F.sum("_sd_sum").cast("double"), F.sum("_sd_n")).alias("avg_shipping_days"))
    if date_range:
        final += [F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date")]
    totals = pre.groupBy(*by).agg(*final)
    if not documents:
        return totals
    # Documents are counted apart, so that no totals move with each of them.
    sold = widened(fact.select(*fact_keys, "sales_id").distinct())
    counted = sold.groupBy(*[F.col(c).alias(f"_d_{c}") for c in by]).agg(F.count_distinct("sales_id").alias("sales_documents"))
    if not by:  # two single rows
        both = totals.unionByName(counted, allowMissingColumns=True)
        return both.agg(*[F.max(c).alias(c) for c in both.columns])
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_d_{c}")) if not drop_null_keys else F.col(c) == F.col(f"_d_{c}") for c in by])
    return totals.join(counted, same_group).drop(*[f"_d_{c}" for c in by])
