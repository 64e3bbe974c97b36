"""Master data as it was: versions with the period each was current, and sales linked to them.

Every nightly export of a master is compared with the one before.  Equal
records in a row form one version, which is current from its first export
until the next version's.  A sale takes the versions that were current at the
end of its order date, so later corrections of a master never rewrite reports
on the past.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import MICROS_PER_DAY
from salesmart.operators.cleaning import passes_rules, with_measures
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, sized_join
from salesmart.operators.typed import normalise_text
from salesmart.sources.storage import TableStore, new_version


def master_versions(exports: DataFrame, key: str) -> DataFrame:
    """Every version of each master record with ``valid_from`` and ``valid_to`` (exclusive, NULL while current).

    Of several records exported at one time the greatest counts, compared
    column by column with NULL lowest.  Repeats and padding change nothing;
    a record that comes back after another one is a new version.
    """
    columns = [c for c in exports.columns if c not in (key, "extracted_at")]
    typed = normalise_text(exports, ["extracted_at"]).where(F.col(key).isNotNull())
    nightly = typed.groupBy(key, "extracted_at").agg(F.max(F.struct(*columns)).alias("record"))
    by_time = Window.partitionBy(key).orderBy("extracted_at")
    is_new = ~F.col("record").eqNullSafe(F.lag("record").over(by_time))
    changes = nightly.withColumn("is_new", is_new).where("is_new")
    return changes.select(key, "record.*", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(by_time).alias("valid_to"))


def with_version_at(
    lines: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    output: dict[str, str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """``lines`` with values of the version of ``key`` that was current at the end of ``day`` (UTC).

    ``output`` maps columns of ``versions`` to the names they get.  Each line
    stays one row; without a current version its new columns are NULL.  The
    versions of a key travel as one row, so keys with most of the lines can be
    spread over tasks.
    """
    of_key = versions.groupBy(key).agg(F.collect_list(F.struct("valid_from", "valid_to", *(c for c in output if c != "valid_from"))).alias("_versions"))
    midnight = (F.unix_date(day).cast("long") + 1) * MICROS_PER_DAY

    def is_current(version: Column) -> Column:
        ends = version["valid_to"]
        return (F.unix_micros(version["valid_from"]) < midnight) & (ends.isNull() | (F.unix_micros(ends) >= midnight))

    joined = sized_join(lines, of_key, [key], skew_column=key, policy=policy)
    current = joined.withColumn("_version", F.try_element_at(F.filter("_versions", is_current), F.lit(1)))
    return current.select(*lines.columns, *(F.col("_version")[c].alias(name) for c, name in output.items()))


@dataclass(frozen=True)
class HistoryStar:
    """A stored star whose sales refer to master versions by id and ``valid_from``."""

    dim_customer_version: DataFrame
    dim_material_version: DataFrame
    fact_sales: DataFrame


def write_history_star(
    store: TableStore, lines: DataFrame, customers: DataFrame, materials: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> HistoryStar:
    """Write both version dimensions and the fact that refers to them, and publish them together.

    ``lines`` are the current order lines; those that fail a cleaning rule are left out.
    """
    version = new_version()
    store.write("dim_customer_version", master_versions(customers, "sold_to_customer"), version)
    store.write("dim_material_version", master_versions(materials, "material_id"), version)
    customer_versions, material_versions = (store.read(f"dim_{name}_version", version) for name in ("customer", "material"))
    # Delivery data play no part, so no line is repeated for it.
    measured = with_measures(lines.where(passes_rules()).withColumn("requested_delivery_date", F.lit(None).cast("date")))
    sales = with_version_at(
        measured,
        customer_versions,
        "sold_to_customer",
        "order_date",
        {"valid_from": "customer_valid_from", "customer_segment": "customer_segment", "customer_country": "customer_country"},
        policy,
    )
    sales = with_version_at(
        sales,
        material_versions,
        "material_id",
        "order_date",
        {"valid_from": "material_valid_from", "product_category": "product_category", "brand": "brand"},
        policy,
    )
    fact = sales.select(
        "sales_document",
        "sales_document_item",
        "order_date",
        "sold_to_customer",
        "customer_valid_from",
        "customer_segment",
        "customer_country",
        "material_id",
        "material_valid_from",
        "product_category",
        "brand",
        "order_quantity",
        "amount",
        "profit",
    )
    store.write("fact_sales", fact, version)
    store.commit(version, ["dim_customer_version", "dim_material_version", "fact_sales"])
    return HistoryStar(customer_versions, material_versions, store.read("fact_sales", version))
