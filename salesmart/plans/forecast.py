"""Monthly revenue carried beyond the data, with a test on the last known months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How much the latest month may count against all earlier ones; each series takes what fits its past best.
LATEST_WEIGHTS = (0.05, 0.1, 0.2, 0.35)


def smoothed_level(series: Column) -> Column:
    """The level that a series of months ends at, by exponential smoothing; 0 for an empty series.

    Of the weights allowed, the one counts that would have forecast each month
    from those before it with the smallest total error.
    """
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weights"), F.lit(0.0).alias("error"))

    def fitted(weight: float) -> Column:
        def add_month(past: Column, amount: Column) -> Column:
            missed = F.coalesce(F.abs(amount - F.try_divide(past["total"], past["weights"])), F.lit(0.0))
            return F.struct(
                (past["total"] * (1 - weight) + amount * weight).alias("total"),
                (past["weights"] * (1 - weight) + weight).alias("weights"),
                (past["error"] + missed).alias("error"),
            )

        def finish(past: Column) -> Column:
            return F.struct(past["error"].alias("error"), F.try_divide(past["total"], past["weights"]).alias("level"))

        return F.aggregate(series, start, add_month, finish)

    return F.coalesce(F.array_min(F.array(*map(fitted, LATEST_WEIGHTS)))["level"], F.lit(0.0))


def revenue_forecast(monthly: DataFrame, group: str, months: int = 3) -> DataFrame:
    """``amount`` and ``forecast`` per ``group`` for the last ``months`` known months and as many after them.

    ``monthly`` has one row for each ``group``, ``year`` and ``month`` with
    sales.  The known months are forecast from those before them only, so they
    show how far forecasts are off; later ones use all months and have no
    ``amount``.  Months without sales count as 0.  Rows without a group are
    left out.  A forecast is never negative, even if returns outweigh sales.
    """
    sold = monthly.where(F.col(group).isNotNull()).select(group, (F.col("year") * 12 + F.col("month") - 1).alias("month"), "amount")
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = (span["first"], span["last"]) if span["last"] is not None else (0, 0)
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "amount")))
    filled = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda month: F.coalesce(F.col("by_month")[month], F.lit(0.0)))
    series = sold.groupBy(group).agg(by_month.alias("by_month")).withColumn("series", filled)
    levels = series.select(
        group,
        "by_month",
        smoothed_level(F.slice("series", F.lit(1), F.lit(max(0, last - first + 1 - months)))).alias("before"),
        smoothed_level(F.col("series")).alias("after"),
        F.explode(F.sequence(F.lit(last - months + 1), F.lit(last + months))).alias("month"),
    )
    known = F.col("month") <= last
    return levels.select(
        group,
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
        F.when(known, F.coalesce(F.col("by_month")[F.col("month")], F.lit(0.0))).alias("amount"),
        F.greatest(F.when(known, F.col("before")).otherwise(F.col("after")), F.lit(0.0)).alias("forecast"),
    )
