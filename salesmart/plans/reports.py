"""Dashboard reports over the sales star.

Every report takes a :class:`~salesmart.plans.star.Star` and optional
:class:`~salesmart.plans.view.Slicers` and returns a small DataFrame.  Sums are
exact (see :mod:`salesmart.functions.money`), NULL group keys are left out and
ties in rankings are broken by the group key in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum, round_half_even, safe_pct
from salesmart.operators.joins import sized_join
from salesmart.plans.star import Star
from salesmart.plans.view import NO_SLICERS, Slicers, rollup, sales_view, sliced_fact

# Columns that a breakdown can sum, and those it can group by.
METRICS = ("amount", "profit", "quantity", "discount_amount")
DIMENSIONS = (
    "product_category",
    "brand",
    "material_description",
    "customer_country",
    "customer_city",
    "customer_segment",
    "distribution_channel",
    "sales_organization",
    "payment_terms",
)

# Default selection of the sliced KPI report.
DEFAULT_KPI_SLICERS = Slicers.of(
    years=[2024],
    segments=["Key Account", "Public Sector"],
    channels=["Web Shop", "Field Sales"],
)

DETAIL_COLUMNS = [
    "sales_id",
    "sales_document_item",
    "full_date",
    "company_code",
    "sales_organization",
    "distribution_channel",
    "customer_name",
    "customer_segment",
    "customer_country",
    "material_description",
    "product_category",
    "brand",
    "plant",
    "storage_location",
    "payment_terms",
    "incoterms",
    "quantity",
    "gross_amount",
    "discount_amount",
    "amount",
    "profit",
]


def kpi_frame(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("amount").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        F.col("discount_amount").alias("total_discount"),
        F.col("sales_documents").cast("long"),
        safe_pct("profit", "amount").alias("profit_margin_pct"),
        F.col("avg_shipping_days"),
    )


def kpis(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue, profit, discount, distinct documents, margin and mean shipping days; one row."""
    totals = rollup(star, [], slicers=slicers, sums=("amount", "profit", "discount_amount"), documents=True, shipping=True)
    return kpi_frame(totals)


def kpis_sliced(star: Star, slicers: Slicers = DEFAULT_KPI_SLICERS) -> DataFrame:
    """The KPIs of a slicer selection; no row at all when the selection leaves no rows."""
    totals = rollup(star, [], slicers=slicers, sums=("amount", "profit", "discount_amount"), documents=True, shipping=True)
    return kpi_frame(totals.where(F.col("lines") > 0))


def kpis_over_fact(fact: DataFrame) -> DataFrame:
    """The KPIs over any fact-shaped DataFrame, repeated rows counted as they are."""
    totals = fact.agg(
        exact_sum("amount").alias("amount"),
        exact_sum("profit").alias("profit"),
        exact_sum("discount_amount").alias("discount_amount"),
        F.count_distinct("sales_id").alias("sales_documents"),
        F.try_divide(F.sum("shipping_days").cast("double"), F.count("shipping_days")).alias("avg_shipping_days"),
    )
    return kpi_frame(totals)


def metric_breakdown(
    star: Star,
    metric: str = "amount",
    dimension: str = "product_category",
    n: int = 10,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Top ``n`` values of one dimension by the sum of one metric (the main chart)."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}")
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {sorted(DIMENSIONS)}")
    if n < 1:
        raise ValueError("n must be at least 1")
    grouped = rollup(star, [dimension], slicers=slicers, sums=(metric,))
    return grouped.select(dimension, metric).orderBy(F.desc(metric), F.asc(dimension)).limit(n)


def top_materials(star: Star, n: int = 10, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Top ``n`` (description, brand) pairs by revenue."""
    grouped = rollup(star, ["material_description", "brand"], slicers=slicers, sums=("amount",))
    return (
        grouped.select("material_description", "brand", F.col("amount").alias("revenue"))
        .orderBy(F.desc("revenue"), "material_description", "brand")
        .limit(n)
    )


def monthly_trend(star: Star, metric: str = "amount", slicers: Slicers = NO_SLICERS) -> DataFrame:
    """One row per month with sales: the metric's total and a label such as ``Jan 2023``."""
    grouped = rollup(star, ["year", "month", "month_name"], slicers=slicers, sums=(metric,))
    period = F.concat_ws(" ", F.substring("month_name", 1, 3), F.col("year").cast("string"))
    return grouped.select("year", "month", "month_name", metric, period.alias("period")).orderBy("year", "month")


def revenue_mix(star: Star, column: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per value of ``column``, largest first, all groups."""
    grouped = rollup(star, [column], slicers=slicers, sums=("amount",))
    return grouped.select(column, F.col("amount").alias("revenue")).orderBy(F.desc("revenue"), F.asc(column))


def shipping_performance(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Mean requested lead time (one decimal, halves to even) and revenue per shipping mode."""
    grouped = rollup(star, ["shipping_mode"], slicers=slicers, sums=("amount",), shipping=True)
    return grouped.select(
        "shipping_mode",
        round_half_even("avg_shipping_days", 1).alias("avg_shipping_days"),
        F.col("amount").alias("revenue"),
    ).orderBy(F.desc("revenue"), F.asc("shipping_mode"))


def order_details(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Line-level listing with the order date shown as ``order_date``."""
    view = sales_view(star, slicers).select(*DETAIL_COLUMNS)
    return view.withColumnRenamed("full_date", "order_date").orderBy("order_date", "sales_id", "sales_document_item")


def detail_records(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """The export form of the detail listing: the date column stays ``full_date``."""
    return sales_view(star, slicers).select(*DETAIL_COLUMNS).orderBy("full_date", "sales_id", "sales_document_item")


def slicer_options(star: Star) -> DataFrame:
    """Distinct non-NULL values each slicer offers, as text, in ascending order.

    Each list comes from the distinct keys present in the fact joined to
    their (small, distinct) dimension members; years sort numerically.
    """
    fact = star.fact_sales
    years = (
        fact.select("date_key").distinct().join(star.dim_date, "date_key").select(F.lit("year").alias("slicer"), F.col("year").alias("v"))
    )
    categories = (
        fact.select("product_key").distinct().join(star.dim_product, "product_key")
        .select(F.lit("product_category").alias("slicer"), F.col("product_category").alias("v"))
    )
    segments = (
        fact.select("customer_key").distinct().join(star.dim_customer, "customer_key")
        .select(F.lit("customer_segment").alias("slicer"), F.col("customer_segment").alias("v"))
    )
    channels = fact.select(F.lit("distribution_channel").alias("slicer"), F.col("distribution_channel").alias("v"))
    years = years.select("slicer", F.col("v").cast("string").alias("value"), F.col("v").cast("long").alias("_n"))
    others = [
        df.select("slicer", F.col("v").alias("value"), F.lit(None).cast("long").alias("_n"))
        for df in (categories, segments, channels)
    ]
    union = years
    for df in others:
        union = union.unionByName(df)
    return union.where(F.col("value").isNotNull()).distinct().orderBy("slicer", "_n", "value").select("slicer", "value")


def monthly_revenue_growth(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Monthly revenue with the same month one year earlier and the growth in percent."""
    monthly = rollup(star, ["year", "month"], slicers=slicers, sums=("amount",)).select("year", "month", "amount")
    prior = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("amount").alias("prior_year_amount"))
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.when(
        F.col("prior_year_amount") != 0,
        (F.col("amount") / F.col("prior_year_amount") - F.lit(1.0)) * F.lit(100.0),
    )
    return joined.select("year", "month", "amount", "prior_year_amount", growth.alias("growth_pct")).orderBy("year", "month")


def margin_by_category(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["product_category"], slicers=slicers, sums=("amount", "profit"))
    return grouped.select(
        "product_category",
        F.col("amount").alias("revenue"),
        "profit",
        safe_pct("profit", "amount").alias("margin_pct"),
    ).orderBy(F.desc("revenue"), "product_category")


def brand_share_by_category(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Each brand's share of its category's revenue.

    The category totals are a second small aggregate of the per-brand rows,
    joined back, rather than a window over one partition per category.
    """
    grouped = rollup(star, ["product_category", "brand"], slicers=slicers, sums=("amount",))
    per_brand = grouped.select("product_category", "brand", F.col("amount").alias("revenue"))
    totals = per_brand.groupBy("product_category").agg(exact_sum("revenue").alias("_category_revenue"))
    return (
        per_brand.join(totals, "product_category")
        .select("product_category", "brand", "revenue", safe_pct("revenue", "_category_revenue").alias("share_pct"))
        .orderBy("product_category", F.desc("revenue"), "brand")
    )


def documents_by_month(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["year", "month"], slicers=slicers, documents=True)
    return grouped.select("year", "month", "sales_documents", "lines").orderBy("year", "month")


def monthly_revenue_by_category(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["year", "month", "product_category"], slicers=slicers, sums=("amount",))
    return grouped.select("year", "month", "product_category", "amount").orderBy("year", "month", F.desc("amount"), "product_category")


def shipping_days_by_plant(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["plant", "shipping_mode"], slicers=slicers, sums=("amount",), shipping=True)
    return grouped.select("plant", "shipping_mode", "lines", "avg_shipping_days", F.col("amount").alias("revenue")).orderBy(
        "plant", "shipping_mode"
    )


def top_customers(star: Star, n: int = 20, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Top ``n`` customers by revenue over all their sales areas."""
    grouped = rollup(star, ["sold_to_customer"], slicers=slicers, sums=("amount",), documents=True)
    return (
        grouped.select("sold_to_customer", F.col("amount").alias("revenue"), "sales_documents", "lines")
        .orderBy(F.desc("revenue"), "sold_to_customer")
        .limit(n)
    )


def segment_channel_matrix(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["customer_segment", "distribution_channel"], slicers=slicers, sums=("amount", "profit"))
    return grouped.select("customer_segment", "distribution_channel", F.col("amount").alias("revenue"), "profit").orderBy(
        "customer_segment", "distribution_channel"
    )


def discount_rate_by_channel(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["distribution_channel"], slicers=slicers, sums=("gross_amount", "discount_amount"))
    return grouped.select(
        "distribution_channel",
        F.col("gross_amount").alias("gross"),
        F.col("discount_amount").alias("discount"),
        safe_pct("discount_amount", "gross_amount").alias("discount_rate_pct"),
    ).orderBy("distribution_channel")


def weekday_revenue(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["day_name"], slicers=slicers, sums=("amount",), documents=True)
    return grouped.select("day_name", F.col("amount").alias("revenue"), "sales_documents").orderBy(F.desc("revenue"), "day_name")


def quarterly_revenue_by_org(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["year", "quarter", "sales_organization"], slicers=slicers, sums=("amount",))
    return grouped.select("year", "quarter", "sales_organization", F.col("amount").alias("revenue")).orderBy(
        "year", "quarter", "sales_organization"
    )


def average_order_value_by_segment(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["customer_segment"], slicers=slicers, sums=("amount",), documents=True)
    return grouped.select(
        "customer_segment",
        F.col("amount").alias("revenue"),
        "sales_documents",
        F.try_divide(F.col("amount"), F.col("sales_documents")).alias("avg_document_value"),
    ).orderBy(F.desc("revenue"), "customer_segment")


def customer_activity(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["sold_to_customer"], slicers=slicers, sums=("amount",), documents=True, date_range=True)
    return grouped.select(
        "sold_to_customer",
        "first_order_date",
        "last_order_date",
        "sales_documents",
        "lines",
        F.col("amount").alias("revenue"),
    ).orderBy("sold_to_customer")


def orders_by_priority_and_terms(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    grouped = rollup(star, ["order_priority", "payment_terms"], slicers=slicers, sums=("amount",), documents=True)
    return grouped.select("order_priority", "payment_terms", F.col("amount").alias("revenue"), "sales_documents").orderBy(
        "order_priority", "payment_terms"
    )


def approx_documents_by_month(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Estimated distinct documents per month.

    The fact is reduced to one mergeable HyperLogLog sketch per day (about
    0.8% relative error), and the days' sketches are merged per month.
    """
    fact = sliced_fact(star, slicers)
    per_day = fact.groupBy("date_key").agg(F.hll_sketch_agg("sales_id", 14).alias("_sketch"))
    monthly = (
        per_day.join(F.broadcast(star.dim_date), "date_key")
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("approx_documents"))
    )
    return monthly.select("year", "month", "approx_documents").orderBy("year", "month")


def approx_customers_by_category(star: Star, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Estimated distinct buying customers per product category.

    Sketches are built per (product, customer member) key pair after the fact
    is reduced to its distinct key pairs, then merged per category.
    """
    fact = sliced_fact(star, slicers)
    pairs = fact.select("product_key", "customer_key").distinct()
    customers = star.dim_customer.select("customer_key", "sold_to_customer")
    products = star.dim_product.select("product_key", "product_category")
    keyed = sized_join(pairs, customers, ["customer_key"], "inner", small_bytes=star.size_of("dim_customer"))
    keyed = sized_join(keyed, products, ["product_key"], "inner", small_bytes=star.size_of("dim_product"))
    return (
        keyed.where(F.col("product_category").isNotNull() & F.col("sold_to_customer").isNotNull())
        .groupBy("product_category")
        .agg(F.approx_count_distinct("sold_to_customer", 0.01).cast("double").alias("approx_customers"))
        .orderBy("product_category")
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(star: Star, slicers: Slicers = NO_SLICERS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line revenue per shipping mode (rank error about 1/accuracy)."""
    fact = sliced_fact(star, slicers).where(F.col("shipping_mode").isNotNull())
    qs = fact.groupBy("shipping_mode").agg(F.percentile_approx("amount", list(QUANTILES), accuracy).alias("_values"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    zipped = qs.select("shipping_mode", F.explode(F.arrays_zip(probs.alias("p"), F.col("_values").alias("value"))).alias("z"))
    return zipped.select("shipping_mode", F.col("z.p").alias("p"), F.col("z.value").alias("value")).orderBy("shipping_mode", "p")


def approx_top_materials(star: Star, slicers: Slicers = NO_SLICERS, share: float = 0.01) -> DataFrame:
    """Materials on at least ``share`` of the lines, with their line counts.

    Line counts per product key are combined map-side, mapped to material ids
    and compared with the total; the counts are exact, which is within any
    tolerance an estimate would need.
    """
    per_product = rollup(star, ["material_id"], slicers=slicers)
    total = sliced_fact(star, slicers).count()
    return (
        per_product.where(F.col("lines") >= F.lit(total * share))
        .select("material_id", F.col("lines").alias("approx_lines"))
        .orderBy(F.desc("approx_lines"), "material_id")
    )
