"""Revenue forecasts, on series made up for these tests and on the sales of the test tables."""

from __future__ import annotations

from datetime import date

import pytest

from salesmart import jobs
from salesmart.plans.forecast import LATEST_WEIGHTS, revenue_forecast

SCHEMA = "year int, month int, category string, amount double"


def plain_forecast(series: list[float]) -> float:
    """Each past month forecast by the weighted mean of those before it; the best weight forecasts the next."""

    def mean(past: list[float], weight: float) -> float:
        weights = [(1 - weight) ** age for age in range(len(past))]
        return sum(w * x for w, x in zip(weights, reversed(past))) / sum(weights)

    errors = {w: sum(abs(series[k] - mean(series[:k], w)) for k in range(1, len(series))) for w in LATEST_WEIGHTS}
    return max(0.0, mean(series, min(errors, key=errors.get))) if series else 0.0


def test_forecasts_equal_plain_smoothing(spark):
    """A rising, a late, a negative and a missing category over a turn of the year; 'late' sells nothing in the last month."""
    series = {"rising": [10.0 * k for k in range(1, 9)], "late": [0, 0, 0, 0, 0, 0, 7.5, 0], "returns": [-5.0] * 8, None: [1e9] * 12}
    rows = [(2023 + (8 + k) // 12, (8 + k) % 12 + 1, name, float(x)) for name, values in series.items() for k, x in enumerate(values) if x]
    found = {(r["category"], r["month_start"]): (r["amount"], r["forecast"]) for r in revenue_forecast(spark.createDataFrame(rows, SCHEMA), "category").collect()}
    months = [date(2024, m, 1) for m in range(2, 8)]
    assert set(found) == {(name, month) for name in series if name for month in months}
    for (name, month), (amount, forecast) in found.items():
        k = months.index(month)
        assert amount == (series[name][5 + k] if k < 3 else None)
        assert forecast == pytest.approx(plain_forecast(series[name][:5] if k < 3 else series[name]))


def test_short_and_empty_tables(spark):
    assert revenue_forecast(spark.createDataFrame([], SCHEMA), "category").collect() == []
    found = revenue_forecast(spark.createDataFrame([(2024, 1, "a", 6.0)], SCHEMA), "category").orderBy("month_start").collect()
    assert [r["amount"] for r in found] == [0.0, 0.0, 6.0, None, None, None]
    assert [r["forecast"] for r in found] == pytest.approx([0.0, 0.0, 0.0, 6.0, 6.0, 6.0])


def test_held_out_months_are_forecast_about_as_well_as_by_the_yearly_mean(spark, sf_small):
    monthly = jobs.monthly_revenue_by_category(spark, sf_small).where("product_category is not null").collect()
    last = max(r["year"] * 12 + r["month"] for r in monthly)
    error = plain = 0.0
    for r in jobs.revenue_forecast_by_category(spark, sf_small).where("amount is not null").collect():
        year = [m["amount"] for m in monthly if m["product_category"] == r["product_category"] and last - 15 < m["year"] * 12 + m["month"] <= last - 3]
        error += abs(r["forecast"] - r["amount"])
        plain += abs(sum(year) / 12 - r["amount"])
    assert 0 < error <= 1.25 * plain
