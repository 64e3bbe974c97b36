"""Revenue of past months as it was known at each later month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import utc_date
from salesmart.functions.money import FRACTION, WHOLE
from salesmart.operators.cleaning import passes_rules, with_measures
from salesmart.schemas import LINE_KEY


def revenue_restatements(typed_orders: DataFrame) -> DataFrame:
    """Lines and revenue per order month, for the end of every month from the first export to the last.

    Each version of a line adds its amount in the month that delivered it and
    takes it back in the month that delivered the next one.  Running totals of
    these changes give every month's figures in one pass over the exports.
    They are exact decimals, so that taking back leaves nothing behind.
    """
    exported = utc_date("extracted_at")
    month = (F.year(exported) * 12 + F.month(exported) - 1).alias("month")
    rows = typed_orders.select("*", month).where(F.col("sales_document_item").isNotNull()).distinct()
    by_line = Window.partitionBy(*LINE_KEY).orderBy("month")
    versions = (
        rows.withColumn("latest", F.max("extracted_at").over(by_line.rangeBetween(0, 0)))
        .withColumn("replaced", F.min("month").over(by_line.rangeBetween(1, Window.unboundedFollowing)))
        .where((F.col("extracted_at") == F.col("latest")) & passes_rules())
        .withColumn("requested_delivery_date", F.lit(None).cast("date"))
    )
    amount = F.col("amount")
    sales = with_measures(versions).select(
        F.trunc("order_date", "month").alias("order_month"),
        "month",
        "replaced",
        (amount - amount % 1.0).cast(WHOLE).alias("whole"),
        (amount % 1.0).cast(FRACTION).alias("fraction"),
    )

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("month"), F.lit(sign).alias("lines"), (F.col("whole") * sign).cast(WHOLE).alias("whole"), (F.col("fraction") * sign).cast(FRACTION).alias("fraction"))

    changes = sales.select("order_month", F.inline(F.array(change("month", 1), change("replaced", -1)))).where("month is not null")
    monthly = changes.groupBy("order_month", "month").agg(*(F.sum(c).alias(c) for c in ("lines", "whole", "fraction")))

    # Months without a change repeat the last figures, up to the month of the last export.
    last = typed_orders.select(month).agg(F.max("month").alias("last"))
    in_order = Window.partitionBy("order_month").orderBy("month")
    totals = monthly.select(
        "order_month",
        "month",
        F.lead("month").over(in_order).alias("next"),
        *(F.sum(c).over(in_order).alias(c) for c in ("lines", "whole", "fraction")),
    ).where("lines > 0")
    until = F.coalesce(F.col("next") - 1, F.col("last"))
    known = totals.join(F.broadcast(last)).withColumn("known", F.explode(F.sequence("month", until)))
    return known.select(
        F.make_date(F.floor(F.col("known") / 12).cast("int"), (F.col("known") % 12 + 1).cast("int"), F.lit(1)).alias("known_month"),
        "order_month",
        "lines",
        (F.col("whole").cast("double") + F.col("fraction").cast("double")).alias("revenue"),
    )
