"""One dashboard request as a bundle of reports.

The slicers are applied once: the sliced fact is materialised in the shared
folder and every report of the page is computed from it, so a request reads
and filters the fact a single time however many charts it draws.  Without
slicers the stored fact is used as it is.  An empty selection computes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans import reports
from salesmart.plans.star import Star
from salesmart.plans.view import NO_SLICERS, Slicers, sliced_fact
from salesmart.sources.storage import ensure_checkpoint_dir


@dataclass
class ReportBundle:
    """The reports of one dashboard request; empty when the selection has no rows."""

    reports: dict[str, DataFrame]
    empty: DataFrame

    def as_rows(self) -> DataFrame:
        """All reports as (report, row) pairs, each row rendered as JSON; no rows for an empty selection."""
        out = self.empty
        for name, df in self.reports.items():
            rows = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
            out = out.unionByName(rows)
        return out


def sliced_star(star: Star, slicers: Slicers) -> Star:
    """``star`` with the selected fact rows only, stored once for all reports on them."""
    if slicers.is_empty():
        return star
    ensure_checkpoint_dir(star.fact_sales.sparkSession)
    fact = sliced_fact(star, slicers).checkpoint(eager=True)
    return Star(star.dim_customer, star.dim_product, star.dim_date, fact, star.version, star.sizes)


def chart_rows(star: Star) -> DataFrame:
    """The values of all charts in one table: ``report``, ``position``, ``label``, ``brand``, ``value``, ``avg_shipping_days``.

    Months come in order of time, other groups by largest value.  Without
    sales there are no rows.
    """
    month = F.col("year") * 12 + F.col("month")
    charts = [
        ("metric_breakdown", reports.metric_breakdown(star), "product_category", "amount"),
        ("top_materials", reports.top_materials(star), "material_description", "revenue"),
        ("monthly_revenue", reports.monthly_trend(star, "amount"), "period", "amount"),
        ("monthly_profit", reports.monthly_trend(star, "profit"), "period", "profit"),
        ("segment_mix", reports.revenue_mix(star, "customer_segment"), "customer_segment", "revenue"),
        ("channel_mix", reports.revenue_mix(star, "distribution_channel"), "distribution_channel", "revenue"),
        ("organization_mix", reports.revenue_mix(star, "sales_organization"), "sales_organization", "revenue"),
        ("payment_terms_mix", reports.revenue_mix(star, "payment_terms"), "payment_terms", "revenue"),
        ("shipping_performance", reports.shipping_performance(star), "shipping_mode", "revenue"),
    ]
    rows = [
        chart.select(
            F.lit(name).alias("report"),
            F.col(label).alias("label"),
            (F.col("brand") if "brand" in chart.columns else F.lit(None).cast("string")).alias("brand"),
            F.col(value).alias("value"),
            (F.col("avg_shipping_days") if name == "shipping_performance" else F.lit(None).cast("double")).alias("avg_shipping_days"),
            (month if label == "period" else -F.col(value)).cast("double").alias("place"),
        )
        for name, chart, label, value in charts
    ]
    # A chart has one row per code, month or top material, so its rows fit one task.
    position = F.row_number().over(Window.partitionBy("report").orderBy("place", "label", "brand")).cast("long")
    placed = reduce(DataFrame.unionByName, rows).withColumn("position", position)
    return placed.select("report", "position", "label", "brand", "value", "avg_shipping_days")


def report_bundle(
    star: Star,
    slicers: Slicers = NO_SLICERS,
    metric: str = "amount",
    dimension: str = "product_category",
    n: int = 10,
) -> ReportBundle:
    """KPIs, breakdown, top materials, trends, mixes, shipping performance and details."""
    sliced = sliced_star(star, slicers)
    fact = sliced.fact_sales
    empty = fact.sparkSession.createDataFrame([], "report string, row string")
    if fact.isEmpty():
        return ReportBundle({}, empty)
    return ReportBundle(
        {
            "kpis": reports.kpis(sliced),
            "breakdown": reports.metric_breakdown(sliced, metric, dimension, n),
            "top_materials": reports.top_materials(sliced, n),
            "monthly_revenue": reports.monthly_trend(sliced, "amount"),
            "monthly_profit": reports.monthly_trend(sliced, "profit"),
            "segment_mix": reports.revenue_mix(sliced, "customer_segment"),
            "channel_mix": reports.revenue_mix(sliced, "distribution_channel"),
            "organization_mix": reports.revenue_mix(sliced, "sales_organization"),
            "payment_terms_mix": reports.revenue_mix(sliced, "payment_terms"),
            "plant_mix": reports.revenue_mix(sliced, "plant"),
            "shipping_performance": reports.shipping_performance(sliced),
            "details": reports.order_details(sliced),
        },
        empty,
    )
