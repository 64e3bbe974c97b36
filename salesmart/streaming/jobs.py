"""Structured Streaming jobs over the order and fulfillment exports.

Each job reads its extracts as streams and processes them in micro-batches
with ``foreachBatch`` or an exactly-once file sink.  State that must be
updated in place (current lines, clean lines, daily totals, matches) lives in
a :class:`~salesmart.sources.storage.TableStore`: a batch writes new versions
of the tables it changes and commits them in one manifest row tagged with
its batch id, so a batch replayed after a restart is recognised and skipped.

Upserts are keyed: a batch recomputes only the order lines (or dates, or
line keys) it touches from the stored current versions and replaces exactly
those rows, so the final state equals the batch computation over all input
whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import utc_hour_start
from salesmart.functions.money import fraction_partial, whole_partial
from salesmart.operators.cleaning import clean_lines, first_failed_rule, with_measures
from salesmart.operators.joins import DEFAULT_POLICY, JoinPolicy, sized_join
from salesmart.operators.quality import late_rows
from salesmart.operators.typed import (
    clean_customers,
    clean_materials,
    latest_fulfillment,
    latest_versions,
    type_orders,
)
from salesmart.plans.star import source_store
from salesmart.schemas import LINE_KEY, ORDERS, STAGED_LINE_COLUMNS
from salesmart.sources.extracts import read_extracts
from salesmart.sources.storage import TableStore, new_version
from salesmart.streaming.sources import drain, extract_stream


class BatchLog:
    """Batch bookkeeping on top of a table store."""

    def __init__(self, store: TableStore):
        self.store = store

    def done(self, batch_id: int) -> bool:
        manifest = self.store.manifest()
        if manifest is None or "batch_id" not in manifest.columns:
            return False
        return not manifest.where(F.col("batch_id") == str(batch_id)).isEmpty()

    def latest(self) -> str | None:
        manifest = self.store.manifest()
        if manifest is None or "batch_id" not in manifest.columns:
            return None
        row = manifest.where(F.col("batch_id").isNotNull()).agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def committed_versions(self) -> list[str]:
        manifest = self.store.manifest()
        if manifest is None or "batch_id" not in manifest.columns:
            return []
        return [r["version"] for r in manifest.where(F.col("batch_id").isNotNull()).select("version").collect()]


# --- Order-line ingest ---------------------------------------------------------------


def _prepare_tables(store: TableStore, spark: SparkSession, source_dir: str) -> str:
    """Materialise the tables a batch joins with (masters, latest fulfillment) once per job."""
    existing = store.latest(stage="tables")
    if existing is not None:
        return existing
    extracts = read_extracts(spark, source_dir)
    version = new_version()
    store.write("customers", clean_customers(extracts.customers), version)
    store.write("materials", clean_materials(extracts.materials), version)
    store.write("fulfillment", latest_fulfillment(extracts.fulfillment), version)
    store.commit(version, ["customers", "materials", "fulfillment"], stage="tables")
    return version


def _changed_keys(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("sales_document_item").isNotNull()).select(*LINE_KEY).distinct()


def _replace_keys(previous: DataFrame, changed: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not in ``changed``, plus ``fresh``."""
    return previous.join(changed, key, "left_anti").select(*previous.columns).unionByName(fresh)


def ingest_batch(
    store: TableStore,
    tables_version: str,
    batch: DataFrame,
    batch_id: int,
    daily: bool = False,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> None:
    """Upsert one batch of raw order rows into current lines, clean lines and quarantine."""
    log = BatchLog(store)
    if log.done(batch_id):
        return
    previous = log.latest()
    version = new_version()
    typed = type_orders(batch)
    store.write("batch_rows", typed, version)
    typed = store.read("batch_rows", version)

    with_item = typed.where(F.col("sales_document_item").isNotNull())
    lines = with_item if previous is None else store.read("order_lines", previous).unionByName(with_item)
    store.write("order_lines", latest_versions(lines, LINE_KEY, ORDERS.fieldNames()), version)
    lines = store.read("order_lines", version)
    changed = _changed_keys(typed)

    current = sized_join(lines, changed, LINE_KEY, "left_semi", policy=policy)
    staged = current.join(store.read("fulfillment", tables_version), LINE_KEY, "left")
    customers = store.read("customers", tables_version)
    materials = store.read("materials", tables_version)
    staged = sized_join(staged, customers, ["sold_to_customer"], "left", policy=policy)
    staged = sized_join(staged, materials, ["material_id"], "left", policy=policy)
    fresh_clean = with_measures(clean_lines(staged.select(*STAGED_LINE_COLUMNS)))
    reason = first_failed_rule()
    fresh_rejected = (
        current.unionByName(typed.where(F.col("sales_document_item").isNull()))
        .select(*LINE_KEY, "extracted_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )

    tables = ["batch_rows", "order_lines", "clean_lines", "rejected_lines"]
    if previous is None:
        clean, rejected = fresh_clean, fresh_rejected.distinct()
    else:
        old_clean = store.read("clean_lines", previous)
        clean = _replace_keys(old_clean, changed, fresh_clean, LINE_KEY)
        old_rejected = store.read("rejected_lines", previous)
        kept_rejected = old_rejected.where(F.col("sales_document_item").isNull()).unionByName(
            old_rejected.where(F.col("sales_document_item").isNotNull())
            .join(changed, LINE_KEY, "left_anti")
            .select(*old_rejected.columns)
        )
        rejected = kept_rejected.unionByName(fresh_rejected).distinct()
    store.write("clean_lines", clean, version)
    store.write("rejected_lines", rejected, version)

    if daily:
        clean_now = store.read("clean_lines", version)
        dates = fresh_clean.select("order_date")
        if previous is not None:
            before = store.read("clean_lines", previous).join(changed, LINE_KEY, "left_semi").select("order_date")
            dates = dates.unionByName(before)
        dates = dates.where(F.col("order_date").isNotNull()).distinct()
        totals = (
            clean_now.join(dates, "order_date", "left_semi")
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), whole_partial("amount").alias("amount_whole"), fraction_partial("amount").alias("amount_fraction"))
        )
        if previous is not None:
            totals = _replace_keys(store.read("daily_revenue", previous), dates, totals, ["order_date"])
        store.write("daily_revenue", totals, version)
        tables.append("daily_revenue")
    store.commit(version, tables, batch_id=str(batch_id))


def _ingest(spark: SparkSession, source_dir: str, area: str, daily: bool, max_files: int | None) -> TableStore:
    store = source_store(spark, area, source_dir)
    tables_version = _prepare_tables(store, spark, source_dir)
    stream = extract_stream(spark, source_dir, "erp_orders", max_files)
    drain(
        stream,
        f"{store.root}/_checkpoint",
        batch=lambda df, batch_id: ingest_batch(store, tables_version, df, batch_id, daily),
    )
    return store


def stream_order_line_ingest(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order exports into the clean-line table; return the table after the stream."""
    store = _ingest(spark, source_dir, "stream-ingest", False, max_files_per_trigger)
    return store.read("clean_lines", BatchLog(store).latest())


def stream_daily_revenue(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running revenue per order date, kept current as order exports stream in."""
    store = _ingest(spark, source_dir, "stream-daily", True, max_files_per_trigger)
    totals = store.read("daily_revenue", BatchLog(store).latest())
    amount = F.coalesce(F.col("amount_whole").cast("double") + F.col("amount_fraction").cast("double"), F.lit(0.0))
    return totals.select("order_date", F.col("lines").cast("long"), amount.alias("amount"))


# --- Append-only monitors ---------------------------------------------------------------


def stream_late_line_report(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append order rows exported more than three days after their order date to an alert table."""
    store = source_store(spark, "stream-late", source_dir)
    stream = extract_stream(spark, source_dir, "erp_orders", max_files_per_trigger)
    alerts = late_rows(type_orders(stream))
    sink = f"{store.root}/alerts"
    drain(alerts, f"{store.root}/_checkpoint", sink=sink)
    return spark.read.parquet(sink)


def hourly_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Append one batch's rows per (UTC hour, document), pre-aggregated within the batch."""
    log = BatchLog(store)
    if log.done(batch_id):
        return
    version = new_version()
    counts = batch.groupBy("window_start", "sales_document").agg(F.count(F.lit(1)).alias("rows"))
    store.write("hour_documents", counts, version)
    store.commit(version, ["hour_documents"], batch_id=str(batch_id))


def stream_hourly_export_volume(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order rows and distinct documents per UTC export hour, from the order export stream."""
    store = source_store(spark, "stream-hourly", source_dir)
    stream = extract_stream(spark, source_dir, "erp_orders", max_files_per_trigger).select(
        utc_hour_start("extracted_at").alias("window_start"), "sales_document"
    )
    drain(stream, f"{store.root}/_checkpoint", batch=lambda df, batch_id: hourly_batch(store, df, batch_id))
    versions = BatchLog(store).committed_versions()
    parts = [store.table_path("hour_documents", v) for v in versions]
    if not parts:
        return spark.createDataFrame([], "window_start timestamp, rows long, documents long")
    per_doc = spark.read.parquet(*parts)
    return per_doc.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("sales_document").alias("documents")
    )


# --- Order / fulfillment matching ------------------------------------------------------------

MATCH_COLUMNS = [
    "sales_document",
    "sales_document_item",
    "order_extracted_at",
    "fulfillment_extracted_at",
    "plant",
    "shipping_condition",
]


def match_rows(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pair orders with deliveries of the same line exported from 1 hour before to 30 days after.

    Orders without a pair appear once with NULL delivery columns.
    """
    o = orders.alias("o")
    f = deliveries.alias("f")
    cond = (
        (F.col("o.sales_document") == F.col("f.sales_document"))
        & (F.col("o.sales_document_item") == F.col("f.sales_document_item"))
        & F.expr("unix_micros(f.extracted_at) - unix_micros(o.extracted_at) BETWEEN -3600000000 AND 30 * 86400000000")
    )
    return o.join(f, cond, "left").select(
        F.col("o.sales_document").alias("sales_document"),
        F.col("o.sales_document_item").alias("sales_document_item"),
        F.col("o.extracted_at").alias("order_extracted_at"),
        F.col("f.extracted_at").alias("fulfillment_extracted_at"),
        F.col("f.plant").alias("plant"),
        F.col("f.shipping_condition").alias("shipping_condition"),
    )


def match_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Log one batch of both streams and recompute the matches of the line keys it touches."""
    log = BatchLog(store)
    if log.done(batch_id):
        return
    previous_versions = log.committed_versions()
    previous = max(previous_versions) if previous_versions else None
    version = new_version()
    store.write("events", batch, version)
    events = store.read("events", version)

    all_events = spark_read_all(store, "events", previous_versions + [version])
    touched = events.select("sales_document", "sales_document_item").distinct()
    keyed = all_events.where(F.col("sales_document_item").isNotNull())
    touched_events = keyed.join(touched.where(F.col("sales_document_item").isNotNull()), LINE_KEY, "left_semi")
    orders = touched_events.where(F.col("side") == "order").select(*LINE_KEY, "extracted_at")
    deliveries = touched_events.where(F.col("side") == "fulfillment").select(*LINE_KEY, "extracted_at", "plant", "shipping_condition")
    fresh = match_rows(orders, deliveries)
    # Orders without an item number can never pair; they appear as they arrive.
    loose = events.where((F.col("side") == "order") & F.col("sales_document_item").isNull()).select(
        "sales_document",
        "sales_document_item",
        F.col("extracted_at").alias("order_extracted_at"),
        F.lit(None).cast("timestamp").alias("fulfillment_extracted_at"),
        F.lit(None).cast("string").alias("plant"),
        F.lit(None).cast("string").alias("shipping_condition"),
    )
    fresh = fresh.unionByName(loose)
    if previous is not None:
        old = store.read("matches", previous)
        kept = old.where(F.col("sales_document_item").isNull()).unionByName(
            old.where(F.col("sales_document_item").isNotNull()).join(touched, LINE_KEY, "left_anti").select(*old.columns)
        )
        fresh = kept.unionByName(fresh)
    store.write("matches", fresh, version)
    store.commit(version, ["events", "matches"], batch_id=str(batch_id))


def spark_read_all(store: TableStore, name: str, versions: list[str]) -> DataFrame:
    return store.spark.read.parquet(*[store.table_path(name, v) for v in versions])


def stream_order_fulfillment_match(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match streamed order rows with streamed fulfillment rows of the same line."""
    store = source_store(spark, "stream-match", source_dir)
    orders = extract_stream(spark, source_dir, "erp_orders", max_files_per_trigger).select(
        F.lit("order").alias("side"),
        "sales_document",
        "sales_document_item",
        "extracted_at",
        F.lit(None).cast("string").alias("plant"),
        F.lit(None).cast("string").alias("shipping_condition"),
    )
    deliveries = extract_stream(spark, source_dir, "erp_fulfillment", max_files_per_trigger).select(
        F.lit("fulfillment").alias("side"),
        "sales_document",
        "sales_document_item",
        "extracted_at",
        "plant",
        "shipping_condition",
    )
    drain(orders.unionByName(deliveries), f"{store.root}/_checkpoint", batch=lambda df, batch_id: match_batch(store, df, batch_id))
    latest = BatchLog(store).latest()
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(MATCH_COLUMNS, ["long", "long", "timestamp", "timestamp", "string", "string"])))
    return store.read("matches", latest).select(*MATCH_COLUMNS)
