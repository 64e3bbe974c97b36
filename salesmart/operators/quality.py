"""Data-quality and monitoring checks on the raw and staged extracts.

These answer the questions a data team asks before trusting a refresh: which
rows arrive twice, which master records conflict, which lines lack delivery
data or point to unknown masters, how spelling variants split report groups,
and how much and how late the exports arrive.  All are plain aggregations and
anti/semi-joins; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import lag_days, utc_date
from salesmart.functions.money import exact_sum
from salesmart.functions.text import fold_code
from salesmart.schemas import LINE_KEY


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows stored more than once, compared exactly on all columns, with their copies."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def master_conflicts(master_clean: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Ids with two or more distinct master versions and the current lines that use them."""
    versions = master_clean.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    usage = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("order_lines"))
    return (
        versions.join(usage, key, "left")
        .select(key, "versions", F.coalesce("order_lines", F.lit(0)).cast("long").alias("order_lines"))
    )


def _count_rows(rows: list[tuple[str, DataFrame]], label: str, value: str) -> DataFrame:
    out = None
    for name, df in rows:
        counted = df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), F.col(value).cast("long"))
        out = counted if out is None else out.unionByName(counted)
    return out


def fulfillment_coverage(lines: DataFrame, fulfillment_latest: DataFrame) -> DataFrame:
    """Line keys without delivery data, delivery data without a line, and conflicting deliveries."""
    line_keys = lines.select(*LINE_KEY).distinct()
    delivery_keys = fulfillment_latest.select(*LINE_KEY).distinct()
    conflicting = fulfillment_latest.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return _count_rows(
        [
            ("order_line_without_fulfillment", line_keys.join(delivery_keys, LINE_KEY, "left_anti")),
            ("fulfillment_without_order_line", delivery_keys.join(line_keys, LINE_KEY, "left_anti")),
            ("line_with_conflicting_fulfillment", conflicting),
        ],
        "status",
        "line_keys",
    )


def unknown_references(lines: DataFrame, customers_clean: DataFrame, materials_clean: DataFrame) -> DataFrame:
    """Current lines whose customer or material reference is missing or unknown to the master.

    Master ids are made distinct before the anti-joins, so each side of a join
    is a set of ids and a hot customer only meets one matching row.
    """
    customer_ids = customers_clean.select("sold_to_customer").distinct()
    material_ids = materials_clean.select("material_id").distinct()
    with_customer = lines.where(F.col("sold_to_customer").isNotNull())
    with_material = lines.where(F.col("material_id").isNotNull())
    return _count_rows(
        [
            ("missing_customer", lines.where(F.col("sold_to_customer").isNull())),
            ("unknown_customer", with_customer.join(customer_ids, "sold_to_customer", "left_anti")),
            ("missing_material", lines.where(F.col("material_id").isNull())),
            ("unknown_material", with_material.join(material_ids, "material_id", "left_anti")),
        ],
        "kind",
        "lines",
    )


def negative_lead_times(clean: DataFrame) -> DataFrame:
    """Per shipping condition: lines, lines requesting delivery before the order date, lines without a date."""
    early = F.col("requested_delivery_date") < F.col("order_date")
    grouped = (
        clean.where(F.col("shipping_condition").isNotNull())
        .groupBy("shipping_condition")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(early, F.lit(False))).alias("negative_lines"),
            F.count_if(F.col("requested_delivery_date").isNull()).alias("missing_date_lines"),
        )
    )
    return grouped.select(
        "shipping_condition",
        "lines",
        "negative_lines",
        "missing_date_lines",
        (F.col("negative_lines") / F.col("lines")).alias("negative_share"),
    )


def case_variants(columns: list[tuple[str, DataFrame]]) -> DataFrame:
    """Codes whose raw spellings differ only by case or surrounding white space.

    ``columns`` pairs a column name with a one-column DataFrame of its raw
    values.  Spellings are counted per folded value after a map-side count of
    each raw spelling.
    """
    out = None
    for name, values in columns:
        raw = values.select(F.col(values.columns[0]).alias("raw")).where(F.col("raw").isNotNull())
        spellings = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n")).withColumn("folded", fold_code("raw"))
        grouped = (
            spellings.where(F.col("folded") != "")
            .groupBy("folded")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .where(F.col("spellings") >= 2)
            .select(F.lit(name).alias("column_name"), "folded", "spellings", F.col("rows").cast("long"))
        )
        out = grouped if out is None else out.unionByName(grouped)
    return out


def revenue_by_document_type(clean: DataFrame) -> DataFrame:
    """Lines, revenue and free-of-charge lines per sales document type."""
    return (
        clean.where(F.col("document_type").isNotNull())
        .groupBy("document_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("amount").alias("revenue"),
            F.count_if(F.col("net_unit_price") == 0).alias("zero_price_lines"),
        )
    )


def extract_volume_by_day(extracts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Raw rows and distinct documents per extract and UTC export day."""
    out = None
    for name, df in extracts:
        grouped = (
            df.select(utc_date("extracted_at").alias("export_date"), "sales_document")
            .groupBy("export_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sales_document").alias("documents"))
            .select(F.lit(name).alias("extract"), "export_date", "rows", "documents")
        )
        out = grouped if out is None else out.unionByName(grouped)
    return out


def export_lag_by_month(typed_orders: DataFrame) -> DataFrame:
    """How many days after the order date rows are exported, per order month."""
    rows = typed_orders.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        lag_days("order_date", "extracted_at").alias("lag_days"),
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > 3).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("avg_lag_days"),
    )


def late_rows(typed_orders: DataFrame, threshold_days: int = 3) -> DataFrame:
    """Rows exported more than ``threshold_days`` whole days after their order date."""
    lag = lag_days("order_date", "extracted_at")
    return (
        typed_orders.where(F.col("order_date").isNotNull())
        .select("sales_document", "sales_document_item", "order_date", "extracted_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > threshold_days)
    )

