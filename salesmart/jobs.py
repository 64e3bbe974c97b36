"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the four ERP extracts
(``erp_customers``, ``erp_materials``, ``erp_orders``, ``erp_fulfillment``,
each as ``<name>.parquet``).  Jobs that write (landing, refresh, exports,
merges, streams) write below the shared folder named by
``spark.checkpoint.dir`` and return the rows they wrote or a summary.

Report jobs read the published star of the snapshot in ``source_dir``; the
star is built once per snapshot (see :func:`salesmart.plans.star.star_for_source`)
and reused by every later report on the same data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.cleaning import (
    clean_order_lines as _clean_order_lines,
    rejected_lines,
    staged_lines,
)
from salesmart.operators.dimensions import build_fact_sales
from salesmart.operators.typed import (
    clean_customers,
    clean_materials,
    latest_fulfillment,
    latest_order_lines,
    latest_versions,
    type_orders,
)
from salesmart.plans import history, incremental, master_changes, reports
from salesmart.plans.baskets import bought_together
from salesmart.plans.bundle import chart_rows, report_bundle, sliced_star
from salesmart.plans.changes import refresh_if_changed
from salesmart.plans.forecast import revenue_forecast
from salesmart.plans.restatements import revenue_restatements as _revenue_restatements
from salesmart.plans.star import (
    KEYS,
    fact_columns,
    forget_published,
    published_table,
    refresh_star,
    snapshot_fingerprint,
    source_store,
    star_for_source,
    write_star,
)
from salesmart.plans.validation import validate_star
from salesmart.plans.view import NO_SLICERS, Slicers, sales_view as _sales_view
from salesmart.schemas import CUSTOMER_MEMBER, EXTRACT_SCHEMAS, LINE_KEY, MASTER_EXPORT_SCHEMAS, ORDERS, PRODUCT_MEMBER
from salesmart.sources.csv_io import write_csv_tables
from salesmart.sources.extracts import read_extracts, read_landed_extracts, read_tables
from salesmart.sources.storage import TableStore, new_version


def _store(spark: SparkSession, area: str, source_dir: str) -> TableStore:
    return source_store(spark, area, source_dir)


def _current_lines(spark: SparkSession, source_dir: str, orders: DataFrame) -> DataFrame:
    """Current order lines: stored with the published star when there is one, else computed."""
    stored = published_table(spark, source_dir, "order_lines_latest")
    return stored if stored is not None else latest_order_lines(type_orders(orders))


def _clean_lines(spark: SparkSession, source_dir: str, table: str = "sold_lines") -> DataFrame:
    """Clean lines: stored with the published star when there is one, else computed."""
    extracts = read_extracts(spark, source_dir)
    stored = published_table(spark, source_dir, table)
    return stored if stored is not None else _clean_order_lines(extracts)


# --- Typed and current extracts ---------------------------------------------


def order_rows_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row typed: text stripped, placeholders NULL, dates and numbers parsed."""
    return type_orders(read_extracts(spark, source_dir, ["erp_orders"]).orders)


def customer_master_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised customer master; conflicting versions of a customer stay side by side."""
    return clean_customers(read_extracts(spark, source_dir, ["erp_customers"]).customers)


def material_master_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised material master; conflicting versions of a material stay side by side."""
    return clean_materials(read_extracts(spark, source_dir, ["erp_materials"]).materials)


def fulfillment_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fulfillment rows of each order line's latest export."""
    return latest_fulfillment(read_extracts(spark, source_dir, ["erp_fulfillment"]).fulfillment)


def order_lines_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every order line, upserted into the staged line table.

    The export rows are merged with the table's previous version by line key:
    the latest export of a line wins and exact repeats collapse.  Merging is
    idempotent, so running it again on the same input leaves the table as it was.
    """
    typed = type_orders(read_extracts(spark, source_dir, ["erp_orders"]).orders)
    store = _store(spark, "staged", source_dir)
    previous = store.latest(table="order_lines_latest")
    rows = typed.where(F.col("sales_document_item").isNotNull())
    if previous is not None:
        rows = store.read("order_lines_latest", previous).unionByName(rows)
    version = new_version()
    store.write("order_lines_latest", latest_versions(rows, LINE_KEY, ORDERS.fieldNames()), version)
    store.commit(version, ["order_lines_latest"], table="order_lines_latest")
    return store.read("order_lines_latest", version)


def joined_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines with customer, material and fulfillment attributes (29 columns)."""
    ex = read_extracts(spark, source_dir)
    return staged_lines(ex, lines=_current_lines(spark, source_dir, ex.orders))


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with revenue, discount, cost, profit and shipping-day measures."""
    return _clean_lines(spark, source_dir, "clean_order_lines")


def clean_order_lines_keep_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning that keeps lines lacking a customer or material id, each with NULL attributes on that side."""
    return _clean_order_lines(read_extracts(spark, source_dir), keep_missing_keys=True)


def rejected_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected order rows with the first cleaning rule each fails, written to a quarantine table.

    When a star has been published from these files its quarantine table is
    the answer; otherwise the rejections are computed and stored.
    """
    extracts = read_extracts(spark, source_dir)
    stored = published_table(spark, source_dir, "rejected_order_lines")
    if stored is not None:
        return stored
    rejected = rejected_lines(extracts)
    store = _store(spark, "staged", source_dir)
    version = new_version()
    store.write("rejected_order_lines", rejected, version)
    store.commit(version, ["rejected_order_lines"], table="rejected_order_lines")
    return store.read("rejected_order_lines", version)


def duplicate_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows exported more than once identically, with their number of copies."""
    return quality.duplicate_rows(read_extracts(spark, source_dir, ["erp_orders"]).orders)


def staging_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four raw extracts unchanged as header CSV folders; rows written per extract."""
    extracts = read_extracts(spark, source_dir).as_dict()
    store = TableStore.in_shared_folder(spark, "staging")
    _, counts = write_csv_tables(store, extracts)
    return counts.select(F.col("name").alias("extract"), "rows_written")


# --- The star ----------------------------------------------------------------


def _star(spark: SparkSession, source_dir: str):
    return star_for_source(spark, source_dir)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one member per customer, sales organization and channel, dense keys."""
    return _star(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: materials sold on clean lines, dense keys in material order."""
    return _star(spark, source_dir).dim_product


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per order date seen on clean lines."""
    return _star(spark, source_dir).dim_date


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per clean order line with surrogate keys and measures."""
    return fact_columns(_star(spark, source_dir).fact_sales)


def fact_sales_customer_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with customer keys looked up by customer number alone, which repeats lines.

    Each line is paired with every member of its customer and material, so
    summed measures are inflated; kept to compare with figures produced that way.
    """
    star = _star(spark, source_dir)
    store = _store(spark, "warehouse", source_dir)
    clean = store.read("sold_lines", star.version).drop(*KEYS)
    return build_fact_sales(clean, star.dim_customer, star.dim_product, customer_join="customer_only")


def star_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a new published star version, which every later report reads; returns the written fact."""
    read_extracts(spark, source_dir)
    store = _store(spark, "warehouse", source_dir)
    star = refresh_star(spark, source_dir, store, fingerprint=snapshot_fingerprint(spark, source_dir))
    forget_published(store)
    return fact_columns(star.fact_sales)


def star_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation checks of the built star, saved beside it; one row per check."""
    star = _star(spark, source_dir)
    store = _store(spark, "warehouse", source_dir)
    return validate_star(spark, store, star, read_extracts(spark, source_dir))


def star_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the star as header CSV folders ordered by key; rows written per table."""
    star = _star(spark, source_dir)
    tables = {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_date": star.dim_date,
        "fact_sales": fact_columns(star.fact_sales),
    }
    order = {
        "dim_customer": ["customer_key"],
        "dim_product": ["product_key"],
        "dim_date": ["date_key"],
        "fact_sales": ["sales_id", "sales_document_item"],
    }
    _, counts = write_csv_tables(_store(spark, "star-csv", source_dir), tables, order)
    return counts.select(F.col("name").alias("table_name"), "rows_written")


def dim_customer_key_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension refreshed without renumbering, from a star built before the cutoff."""
    return incremental.merged_dimensions(spark, source_dir, _store(spark, "merge", source_dir)).dim_customer


def dim_product_key_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension refreshed without renumbering, from a star built before the cutoff."""
    return incremental.merged_dimensions(spark, source_dir, _store(spark, "merge", source_dir)).dim_product


def fact_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines changed after the cutoff merged into the fact built before it, keys kept stable."""
    return incremental.upserted_fact(spark, source_dir, _store(spark, "merge", source_dir))


def star_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental refresh in runs by export time; the final fact with natural keys."""
    return incremental.incremental_refresh(spark, source_dir, _store(spark, "incremental", source_dir))


def star_refresh_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the extracts as CSV and build the star from the landed text alone; returns the written fact."""
    staging = _store(spark, "staging", source_dir)
    extracts = read_extracts(spark, source_dir).as_dict()
    landed, _ = write_csv_tables(staging, extracts)
    return refresh_from_landing(_store(spark, "warehouse-from-staging", source_dir), {name: staging.table_path(name, landed) for name in extracts})


def refresh_from_landing(store: TableStore, landing: dict[str, str]) -> DataFrame:
    """Build and publish a star from CSV folders, one for each extract; returns the written fact."""
    star = write_star(store, read_landed_extracts(store.spark, landing), new_version())
    return fact_columns(star.fact_sales)


def star_refresh_changes(
    spark: SparkSession, source_dir: str, cutoff: datetime = incremental.DEFAULT_CUTOFF
) -> DataFrame:
    """Publish the star known at ``cutoff``, then refresh it with all exports if they change anything.

    Returns the rows added, removed and unchanged in each table.
    """
    extracts = read_extracts(spark, source_dir)
    store = _store(spark, "scheduled", source_dir)
    write_star(store, incremental.exported_before(extracts, cutoff), new_version())
    return refresh_if_changed(store, extracts)


def customer_master_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's master data with the period it was current."""
    exports = read_tables(spark, source_dir, {"erp_customer_exports": MASTER_EXPORT_SCHEMAS["erp_customer_exports"]})
    return history.master_versions(exports["erp_customer_exports"], "sold_to_customer")


def star_with_master_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A star whose sales keep the customer and material data of their order date; returns the written fact."""
    tables = read_tables(spark, source_dir, {"erp_orders": ORDERS} | MASTER_EXPORT_SCHEMAS)
    lines = latest_order_lines(type_orders(tables["erp_orders"]))
    store = _store(spark, "history", source_dir)
    return history.write_history_star(store, lines, tables["erp_customer_exports"], tables["erp_material_exports"]).fact_sales


def star_master_change_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh in runs in which changed masters reach every stored sale; returns the sales with their newest masters."""
    tables = {name: EXTRACT_SCHEMAS[name] for name in ("erp_orders", "erp_fulfillment")} | MASTER_EXPORT_SCHEMAS
    exports = read_tables(spark, source_dir, tables)
    sales = master_changes.refresh_in_runs(_store(spark, "master-changes", source_dir), exports)
    return sales.select(
        *LINE_KEY,
        "order_date",
        *CUSTOMER_MEMBER,
        *PRODUCT_MEMBER,
        "plant",
        "order_quantity",
        "amount",
        "profit",
        "shipping_days",
    )


# --- Reports -------------------------------------------------------------------


def sales_view(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Each fact row with its customer, product and date attributes."""
    return _sales_view(_star(spark, source_dir), slicers)


def slicer_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values each report slicer offers: years, categories, segments and channels."""
    return reports.slicer_options(_star(spark, source_dir))


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit, discount, distinct documents, margin and mean shipping days over all sales."""
    return reports.kpis(_star(spark, source_dir))


def kpis_sliced(spark: SparkSession, source_dir: str, slicers: Slicers = reports.DEFAULT_KPI_SLICERS) -> DataFrame:
    """The KPIs for a slicer selection; no row when the selection leaves no sales."""
    return reports.kpis_sliced(_star(spark, source_dir), slicers)


def kpis_customer_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs over the repeated-row fact of the customer-number-only lookup."""
    return reports.kpis_over_fact(fact_sales_customer_only(spark, source_dir))


def metric_breakdown(
    spark: SparkSession,
    source_dir: str,
    metric: str = "amount",
    dimension: str = "product_category",
    n: int = 10,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Top n values of one dimension by the sum of one metric (default revenue by category, top 10)."""
    return reports.metric_breakdown(_star(spark, source_dir), metric, dimension, n, slicers=slicers)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's default chart: revenue by product category, top 10."""
    return reports.metric_breakdown(_star(spark, source_dir))


def top_materials(spark: SparkSession, source_dir: str, n: int = 10, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Top n materials by revenue, grouped by description and brand."""
    return reports.top_materials(_star(spark, source_dir), n, slicers=slicers)


def monthly_revenue(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per month in chronological order, labelled like 'Jan 2023'."""
    return reports.monthly_trend(_star(spark, source_dir), "amount", slicers=slicers)


def monthly_profit(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Profit per month in chronological order, labelled like 'Jan 2023'."""
    return reports.monthly_trend(_star(spark, source_dir), "profit", slicers=slicers)


def order_details(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Line-level listing of the sales, ordered by order date, document and item."""
    return reports.order_details(_star(spark, source_dir), slicers=slicers)


def details_export(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Export the selected detail records as a header CSV file set; returns the exported rows."""
    return _export_details(spark, source_dir, reports.detail_records(_star(spark, source_dir), slicers))


def _export_details(spark: SparkSession, source_dir: str, records: DataFrame) -> DataFrame:
    order = {"details": ["full_date", "sales_id", "sales_document_item"]}
    write_csv_tables(_store(spark, "exports", source_dir), {"details": records}, order, new_version())
    return records


def filtered_dashboard_charts(
    spark: SparkSession, source_dir: str, slicers: Slicers = reports.DEFAULT_KPI_SLICERS
) -> DataFrame:
    """Every chart of the dashboard for a slicer selection, whose detail records are exported as CSV."""
    selected = sliced_star(_star(spark, source_dir), slicers)
    _export_details(spark, source_dir, reports.detail_records(selected))
    return chart_rows(selected)


def segment_mix(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per customer segment, largest first."""
    return reports.revenue_mix(_star(spark, source_dir), "customer_segment", slicers=slicers)


def channel_mix(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per distribution channel of the order, largest first."""
    return reports.revenue_mix(_star(spark, source_dir), "distribution_channel", slicers=slicers)


def organization_mix(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per sales organization of the order, largest first."""
    return reports.revenue_mix(_star(spark, source_dir), "sales_organization", slicers=slicers)


def payment_terms_mix(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per payment terms, largest first."""
    return reports.revenue_mix(_star(spark, source_dir), "payment_terms", slicers=slicers)


def plant_mix(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Revenue per delivering plant, largest first."""
    return reports.revenue_mix(_star(spark, source_dir), "plant", slicers=slicers)


def shipping_performance(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Mean requested lead time (one decimal) and revenue per shipping mode."""
    return reports.shipping_performance(_star(spark, source_dir), slicers=slicers)


def dashboard_report_bundle(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """One dashboard request: every report of the page under one slicer selection."""
    return report_bundle(_star(spark, source_dir), slicers).as_rows()


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month and product category."""
    return reports.monthly_revenue_by_category(_star(spark, source_dir))


def revenue_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of each product category: the last three months with a forecast made before them, and the next three."""
    return revenue_forecast(reports.monthly_revenue_by_category(_star(spark, source_dir)), "product_category")


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per product category."""
    return reports.margin_by_category(_star(spark, source_dir))


def documents_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales documents and lines per month."""
    return reports.documents_by_month(_star(spark, source_dir))


def shipping_days_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, mean requested lead time and revenue per plant and shipping mode."""
    return reports.shipping_days_by_plant(_star(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return reports.monthly_revenue_growth(_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Top n customers by revenue over all their sales areas, with documents and lines."""
    return reports.top_customers(_star(spark, source_dir), n)


def segment_channel_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and profit per customer segment and distribution channel."""
    return reports.segment_channel_matrix(_star(spark, source_dir))


def discount_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sales, discounts and effective discount rate per channel."""
    return reports.discount_rate_by_channel(_star(spark, source_dir))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and documents per weekday of the order date."""
    return reports.weekday_revenue(_star(spark, source_dir))


def quarterly_revenue_by_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per quarter and sales organization."""
    return reports.quarterly_revenue_by_org(_star(spark, source_dir))


def average_order_value_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, documents and mean document value per customer segment."""
    return reports.average_order_value_by_segment(_star(spark, source_dir))


def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date, documents, lines and revenue per customer."""
    return reports.customer_activity(_star(spark, source_dir))


def orders_by_priority_and_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and documents per order priority and payment terms."""
    return reports.orders_by_priority_and_terms(_star(spark, source_dir))


def brand_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's share of its category's revenue."""
    return reports.brand_share_by_category(_star(spark, source_dir))


def approx_documents_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct documents per month from mergeable sketches."""
    return reports.approx_documents_by_month(_star(spark, source_dir))


def approx_customers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per product category."""
    return reports.approx_customers_by_category(_star(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of line revenue per shipping mode."""
    return reports.approx_amount_quantiles(_star(spark, source_dir))


def approx_top_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials on at least one percent of the lines, with their line counts."""
    return reports.approx_top_materials(_star(spark, source_dir))


# --- Data quality ----------------------------------------------------------------


def customer_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with several master versions and the current lines they touch."""
    ex = read_extracts(spark, source_dir, ["erp_customers", "erp_orders"])
    lines = _current_lines(spark, source_dir, ex.orders)
    return quality.master_conflicts(clean_customers(ex.customers), lines, "sold_to_customer")


def material_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials with several master versions and the current lines they touch."""
    ex = read_extracts(spark, source_dir, ["erp_materials", "erp_orders"])
    lines = _current_lines(spark, source_dir, ex.orders)
    return quality.master_conflicts(clean_materials(ex.materials), lines, "material_id")


def fulfillment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without delivery data, delivery data without lines, conflicting deliveries."""
    ex = read_extracts(spark, source_dir, ["erp_orders", "erp_fulfillment"])
    lines = _current_lines(spark, source_dir, ex.orders)
    return quality.fulfillment_coverage(lines, latest_fulfillment(ex.fulfillment))


def unknown_reference_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines whose customer or material reference is missing or unknown."""
    ex = read_extracts(spark, source_dir, ["erp_orders", "erp_customers", "erp_materials"])
    lines = _current_lines(spark, source_dir, ex.orders)
    return quality.unknown_references(lines, clean_customers(ex.customers), clean_materials(ex.materials))


def negative_lead_time_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipping condition, clean lines requesting delivery before the order date."""
    return quality.negative_lead_times(_clean_lines(spark, source_dir))


def case_variant_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes whose raw spellings differ only by case or padding."""
    ex = read_extracts(spark, source_dir, ["erp_orders", "erp_customers"])
    return quality.case_variants(
        [
            ("distribution_channel", ex.orders.select("distribution_channel")),
            ("sales_organization", ex.orders.select("sales_organization")),
            ("payment_terms", ex.orders.select("payment_terms")),
            ("customer_segment", ex.customers.select("customer_segment")),
        ]
    )


def revenue_by_document_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and free-of-charge lines per sales document type."""
    return quality.revenue_by_document_type(_clean_lines(spark, source_dir))


def extract_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows and distinct documents per extract and UTC export day."""
    ex = read_extracts(spark, source_dir, ["erp_orders", "erp_fulfillment"])
    return quality.extract_volume_by_day([("erp_orders", ex.orders), ("erp_fulfillment", ex.fulfillment)])


def export_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lag in days per order month."""
    return quality.export_lag_by_month(order_rows_typed(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order month's lines and revenue as they were known at the end of every month since the first export."""
    return _revenue_restatements(order_rows_typed(spark, source_dir))


def materials_bought_together(spark: SparkSession, source_dir: str, min_documents: int = 2) -> DataFrame:
    """Pairs of materials that share sales documents, and how far that exceeds chance."""
    return bought_together(_clean_lines(spark, source_dir), min_documents)
