"""Typing and de-duplicating the raw extracts.

* :func:`type_orders` turns each raw order row into typed values.
* :func:`clean_customers` / :func:`clean_materials` normalise the masters and
  collapse repeated rows, keeping conflicting versions side by side.
* :func:`latest_versions` keeps, per order line, the latest exported version.

Rows are moved once, by their line; exact repeats collapse as they are read
there, so a row exported millions of times takes the memory of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parse import date_from_text, double_from_text
from salesmart.functions.text import null_tokens_to_null, strip_text
from salesmart.schemas import CUSTOMERS, FULFILLMENT, LINE_KEY, MATERIALS, ORDERS

ORDER_DATE_COLUMNS = ["order_date"]
ORDER_NUMBER_COLUMNS = ["order_quantity", "net_unit_price", "discount_pct"]
ORDER_PASSTHROUGH = ["sales_document", "sales_document_item", "extracted_at"]


def type_orders(orders: DataFrame) -> DataFrame:
    """One typed row per raw order row, repeats included.

    Text is stripped and placeholder words become NULL; ``order_date`` is a
    date only when it reads yyyy-M-d and names a real day; quantity, price and
    discount are doubles only in plain decimal notation; a missing discount is 0.
    """
    normalised = normalise_text(orders, ORDER_PASSTHROUGH)
    cols = []
    for name in ORDERS.fieldNames():
        if name in ORDER_DATE_COLUMNS:
            cols.append(date_from_text(F.col(name)).alias(name))
        elif name == "discount_pct":
            cols.append(F.coalesce(double_from_text(F.col(name)), F.lit(0.0)).alias(name))
        elif name in ORDER_NUMBER_COLUMNS:
            cols.append(double_from_text(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return normalised.select(*cols)


def normalise_text(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Strip every text column, then map placeholder words to NULL.

    Three steps (strip, map, then the caller's parsing) in separate
    projections: each step reads the previous one's value more than once,
    and the optimizer keeps such projections apart instead of repeating the
    work inside one expression.
    """
    cols = [c for c in df.columns if c not in keep]
    stripped = df.select(*[F.col(c) if c in keep else strip_text(c).alias(c) for c in df.columns])
    return stripped.select(*[F.col(c) if c not in cols else null_tokens_to_null(c).alias(c) for c in df.columns])


def _clean_master(master: DataFrame, columns: list[str], key: str) -> DataFrame:
    normalised = normalise_text(master.select(*columns))
    return normalised.where(F.col(key).isNotNull()).distinct()


def clean_customers(customers: DataFrame) -> DataFrame:
    """Normalised customer master, one row per distinct version of a customer."""
    return _clean_master(customers, CUSTOMERS.fieldNames(), "sold_to_customer")


def clean_materials(materials: DataFrame) -> DataFrame:
    """Normalised material master, one row per distinct version of a material."""
    return _clean_master(materials, MATERIALS.fieldNames(), "material_id")


def latest_versions(rows: DataFrame, key: list[str], output: list[str]) -> DataFrame:
    """Keep, per key, the distinct rows carrying the greatest ``extracted_at``.

    Rows are brought together by key, made distinct and ranked there, all with
    one shuffle; ties at the latest time all stay.
    The result depends neither on row order nor on partitioning, and applying
    it to its own output changes nothing.
    """
    # Rows at one key and one (latest) time that are distinct including the
    # time are also distinct without it, so no second de-duplication is needed.
    distinct = rows.select(*dict.fromkeys([*output, "extracted_at"])).repartition(*key).distinct()
    by_key = Window.partitionBy(*key)
    latest = distinct.withColumn("_latest", F.max("extracted_at").over(by_key))
    return latest.where(F.col("extracted_at") == F.col("_latest")).select(*output)


def latest_order_lines(typed_orders: DataFrame) -> DataFrame:
    """Current version of every order line; rows without an item number are not lines."""
    lines = typed_orders.where(F.col("sales_document_item").isNotNull())
    return latest_versions(lines, LINE_KEY, ORDERS.fieldNames())


def type_fulfillment(fulfillment: DataFrame) -> DataFrame:
    """Typed fulfillment rows: text normalised, requested date parsed leniently."""
    keys = ("sales_document", "sales_document_item", "extracted_at")
    normalised = normalise_text(fulfillment.select(*FULFILLMENT.fieldNames()), keys)
    return normalised.withColumn("requested_delivery_date", date_from_text(F.col("requested_delivery_date")))


# The deliveries of a stored order line, one value for each distinct delivery row.
DELIVERIES = "deliveries"
FULFILLMENT_OUTPUT = [c for c in FULFILLMENT.fieldNames() if c != "extracted_at"]


def latest_fulfillment(fulfillment: DataFrame) -> DataFrame:
    """Per order line, the distinct delivery rows of its latest export."""
    typed = type_fulfillment(fulfillment)
    return latest_versions(typed, LINE_KEY, FULFILLMENT_OUTPUT)


def with_deliveries(lines: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Order lines with their delivery rows as an array, NULL where there are none."""
    columns = [c for c in FULFILLMENT_OUTPUT if c not in LINE_KEY]
    delivered = fulfillment.groupBy(*LINE_KEY).agg(F.collect_list(F.struct(*columns)).alias(DELIVERIES))
    return lines.join(delivered, LINE_KEY, "left")


def each_delivery(lines: DataFrame) -> DataFrame:
    """One row for each delivery row of a line, and one with NULLs for a line without any."""
    return lines.withColumn(DELIVERIES, F.explode_outer(DELIVERIES)).select("*", f"{DELIVERIES}.*").drop(DELIVERIES)
