"""From extracts to clean, measured order lines.

``staged_lines`` joins the current order lines with both masters and the
fulfillment data into the 29-column staging row; ``clean_lines`` applies the
mandatory-field, range and duplicate rules; ``with_measures`` derives revenue,
discount, cost, profit and shipping days.  ``rejected_lines`` explains, for
every candidate line that the rules drop, the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.functions.money import round_half_even
from salesmart.functions.text import normalize_text
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, sized_join
from salesmart.operators.typed import (
    clean_customers,
    clean_materials,
    latest_fulfillment,
    latest_order_lines,
    latest_versions,
    type_orders,
)
from salesmart.schemas import LINE_KEY, STAGED_LINE_COLUMNS
from salesmart.sources.extracts import Extracts, MissingColumnsError, absent_columns

COST_RATIO = 0.58


def staged_lines(extracts: Extracts, policy: JoinPolicy = DEFAULT_POLICY, lines: DataFrame | None = None) -> DataFrame:
    """Current order lines left-joined with masters and fulfillment (29 columns).

    A line with k matching rows on a side yields k rows; with none, one row
    with NULLs there.  NULL references match nothing and no row is filtered.

    The fulfillment join comes first: both sides are already hash-partitioned
    on the line key by their latest-version step, so it needs no new shuffle.
    The masters are broadcast when their size is proven small, otherwise
    joined with the frequent customer or material salted.  ``lines`` may hold
    the current order lines already computed (and stored) by the caller.
    """
    if lines is None:
        lines = latest_order_lines(type_orders(extracts.orders))
    fulfillment = latest_fulfillment(extracts.fulfillment)
    staged = lines.join(fulfillment, LINE_KEY, "left")
    staged = sized_join(
        staged,
        clean_customers(extracts.customers),
        ["sold_to_customer"],
        "left",
        skew_column="sold_to_customer",
        size_probe=extracts.customers,
        skew_probe=extracts.orders.select(normalize_text("sold_to_customer").alias("sold_to_customer")),
        spread_by=LINE_KEY,
        policy=policy,
    )
    staged = sized_join(
        staged,
        clean_materials(extracts.materials),
        ["material_id"],
        "left",
        skew_column="material_id",
        size_probe=extracts.materials,
        skew_probe=extracts.orders.select(normalize_text("material_id").alias("material_id")),
        spread_by=LINE_KEY,
        policy=policy,
    )
    return staged.select(*STAGED_LINE_COLUMNS)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# Cleaning rules in the order they are checked; each is (reason, passes).
def _rules(keep_missing_keys: bool) -> list[tuple[str, Column]]:
    qty, price, disc = F.col("order_quantity"), F.col("net_unit_price"), F.col("discount_pct")
    rules = [
        ("missing_item", F.col("sales_document_item").isNotNull()),
        ("missing_order_date", F.col("order_date").isNotNull()),
    ]
    if not keep_missing_keys:
        rules += [
            ("missing_customer", F.col("sold_to_customer").isNotNull()),
            ("missing_material", F.col("material_id").isNotNull()),
        ]
    rules += [
        ("missing_quantity", qty.isNotNull()),
        ("missing_price", price.isNotNull()),
        ("quantity_invalid", _finite(qty) & (qty > 0)),
        ("price_invalid", _finite(price) & (price >= 0)),
        ("discount_invalid", disc.isNotNull() & (disc >= 0) & (disc <= 1)),
    ]
    return rules


def passes_rules(keep_missing_keys: bool = False) -> Column:
    """Predicate that is true for lines satisfying every cleaning rule."""
    preds = [F.coalesce(p, F.lit(False)) for _, p in _rules(keep_missing_keys)]
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out & F.col("sales_document").isNotNull()


def first_failed_rule(keep_missing_keys: bool = False) -> Column:
    """Name of the first cleaning rule a line fails, NULL when it passes all."""
    expr = F.lit(None).cast("string")
    for reason, passes in reversed(_rules(keep_missing_keys)):
        expr = F.when(~F.coalesce(passes, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def clean_lines(staged: DataFrame, keep_missing_keys: bool = False) -> DataFrame:
    """Staged lines that pass the cleaning rules, one row per distinct row.

    The rule "one row per distinct staged row" needs no shuffle here: order
    lines are distinct per line key after the latest-version step, each master
    and the fulfillment side are distinct over all columns they contribute,
    so every left-join result is already distinct.
    """
    if absent := absent_columns(staged, STAGED_LINE_COLUMNS, "staged"):
        raise MissingColumnsError(f"Staged lines lack {', '.join(absent)}")
    return staged.select(*STAGED_LINE_COLUMNS).where(passes_rules(keep_missing_keys))


def with_measures(lines: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Add date key and money and shipping-day measures, in the order that fixes each double."""
    qty, price, disc = F.col("order_quantity"), F.col("net_unit_price"), F.col("discount_pct")
    gross = qty * price
    discount = gross * disc
    unit_cost = round_half_even(price * F.lit(cost_ratio), 2)
    days = F.datediff("requested_delivery_date", "order_date")
    return lines.select(
        *lines.columns,
        date_key("order_date").alias("date_key"),
        gross.alias("gross_amount"),
        discount.alias("discount_amount"),
        (gross - discount).alias("amount"),
        unit_cost.alias("unit_cost"),
        (qty * unit_cost).alias("cost_amount"),
        ((gross - discount) - qty * unit_cost).alias("profit"),
        F.when(days < 0, F.lit(0)).otherwise(days).cast("int").alias("shipping_days"),
    )


def clean_order_lines(
    extracts: Extracts,
    keep_missing_keys: bool = False,
    policy: JoinPolicy = DEFAULT_POLICY,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Clean, measured order lines of an export snapshot."""
    return with_measures(clean_lines(staged_lines(extracts, policy, lines), keep_missing_keys))


def rejected_lines(extracts: Extracts, lines: DataFrame | None = None) -> DataFrame:
    """Order rows the cleaning rules reject, each with the first rule it fails.

    Candidates are typed rows without an item number and the current versions
    of lines; superseded versions are not candidates.  Unknown customers or
    materials are not rejections.
    """
    judged = [*LINE_KEY, "extracted_at", "reason"]
    reason = first_failed_rule(keep_missing_keys=False).alias("reason")
    typed = type_orders(extracts.orders).select(*LINE_KEY, "extracted_at", reason)
    # Rows are judged before the current ones are found, so that only the verdicts move.
    current = latest_versions(typed.where(F.col("sales_document_item").isNotNull()), LINE_KEY, judged) if lines is None else lines.select(*judged[:3], reason)
    candidates = typed.where(F.col("sales_document_item").isNull()).unionByName(current)
    return candidates.where(F.col("reason").isNotNull()).distinct()
