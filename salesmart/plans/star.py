"""Building, publishing and reading the sales star.

A refresh reads the four extracts, materialises the current order lines once
in the shared folder (cutting the lineage every dimension and the fact build
on), quarantines rejected lines beside them, builds the three dimensions and
the fact, and publishes all of it as one version of a :class:`TableStore`.  The
fact is stored partitioned by order year so that year slicers prune files.  Its
files also hold what else a clean line says, so clean lines are a view of the
star and their master attributes are stored in the dimensions alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from salesmart.operators.cleaning import passes_rules, rejected_lines, with_measures
from salesmart.operators.dimensions import (
    FACT_RENAMES,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_sales,
    sold_customers,
    sold_products,
)
from salesmart.operators.joins import DEFAULT_POLICY, MOVED, JoinPolicy, estimated_bytes, sized_join
from salesmart.schemas import (
    CUSTOMERS,
    EXTRACT_SCHEMAS,
    FACT_COLUMNS,
    FACT_PARTITION,
    LINE_KEY,
    MATERIALS,
    MEASURE_COLUMNS,
    STAGED_LINE_COLUMNS,
    STAR_SCHEMAS,
)
from salesmart.operators.typed import (
    DELIVERIES,
    clean_customers,
    clean_materials,
    each_delivery,
    latest_fulfillment,
    latest_order_lines,
    type_orders,
    with_deliveries,
)
from salesmart.sources.extracts import Extracts, extract_path, read_extracts
from salesmart.sources.storage import TableStore, new_version

KEYS = ["customer_key", "product_key"]
# What the dimensions say about a clean line, by the dimension.
ATTRIBUTES = {"dim_customer": CUSTOMERS.fieldNames()[1:], "dim_product": MATERIALS.fieldNames()[1:]}
CLEAN_LINE_COLUMNS = [*STAGED_LINE_COLUMNS, *KEYS, *MEASURE_COLUMNS]
OWN_COLUMNS = [c for c in CLEAN_LINE_COLUMNS if c not in sum(ATTRIBUTES.values(), [])]
STAR_TABLES = ["dim_customer", "dim_product", "dim_date", "fact_sales"]

# Part of every snapshot fingerprint: raise it whenever the build logic
# changes, so stars built by an earlier release are not reused.
BUILD_REVISION = "7"


@dataclass(frozen=True)
class Star:
    """The three dimensions and the fact of one published star version."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    version: str | None = None
    sizes: dict[str, int] | None = None

    def size_of(self, table: str) -> int | None:
        """Estimated payload of a dimension, measured when the star was written."""
        return (self.sizes or {}).get(table)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }


def with_order_year(fact: DataFrame) -> DataFrame:
    """The fact with its storage-only partition column, the year of ``date_key``."""
    return fact.withColumn(FACT_PARTITION, F.floor(F.col("date_key") / 10000).cast("int"))


def snapshot_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A digest of the files of an export snapshot: their paths, sizes and modification times.

    One job over the file listing, with one row for each file and no content
    read.  Used to reuse a star already built from the same files.
    """
    parts = None
    for name in EXTRACT_SCHEMAS:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(extract_path(source_dir, name))
            .select(F.lit(name).alias("extract"), "path", F.col("length").alias("size"), F.unix_micros("modificationTime").alias("mtime"))
        )
        parts = files if parts is None else parts.unionByName(files)
    rows = (
        parts.groupBy("extract")
        .agg(F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("path", "size", "mtime")).alias("h"))
        .orderBy("extract")
        .collect()
    )
    text = BUILD_REVISION + "|" + "|".join(f"{r['extract']}:{r['files']}:{r['h']}" for r in rows)
    return hashlib.sha1(text.encode()).hexdigest()


def join_dimensions(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    skew_probe: DataFrame,
    sizes: dict[str, int] | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Valid lines with the keys and attributes of every version of their customer and material.

    The dimensions must hold all versions of each master, for each sales area
    that the lines name.  ``skew_probe`` is cheap to read and holds the lines'
    customers and materials.
    """
    for name, dimension, on in [
        ("dim_customer", dim_customer, ["sold_to_customer", "sales_organization", "distribution_channel"]),
        ("dim_product", dim_product, ["material_id"]),
    ]:
        lines = sized_join(
            lines,
            dimension,
            on,
            null_safe=True,
            skew_column=on[0],
            skew_probe=skew_probe,
            spread_by=LINE_KEY,
            small_bytes=(sizes or {}).get(name),
            policy=policy,
        )
    return lines


def write_star_tables(
    store: TableStore,
    extracts: Extracts,
    version: str,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
) -> tuple[list[str], dict[str, str]]:
    """Build the star of an export snapshot and write every table as ``version``, without publishing it.

    Returns the names of the tables and what the manifest is to say about them.

    The current order lines are stored first, with their deliveries.  The
    customers and materials on valid lines give the dimensions, and one join
    with the keys of each gives the fact; no line carries attributes of its
    masters from task to task.  Each stored table cuts the lineage, so a lost
    executor only recomputes work since the last table.
    """
    lines = latest_order_lines(type_orders(extracts.orders))
    store.write("order_lines_latest", with_deliveries(lines, latest_fulfillment(extracts.fulfillment)), version)
    lines = store.read("order_lines_latest", version)
    store.write("rejected_order_lines", rejected_lines(extracts, lines=lines.drop(DELIVERIES)), version)
    valid = lines.where(passes_rules())
    store.write("dim_customer", build_dim_customer(sold_customers(valid, clean_customers(extracts.customers))), version)
    store.write("dim_product", build_dim_product(sold_products(valid, clean_materials(extracts.materials))), version)
    store.write("dim_date", build_dim_date(valid), version)
    dim_customer = store.read("dim_customer", version, STAR_SCHEMAS["dim_customer"])
    dim_product = store.read("dim_product", version, STAR_SCHEMAS["dim_product"])
    sizes = {"dim_customer": estimated_bytes(dim_customer), "dim_product": estimated_bytes(dim_product)}
    customers, products = (d.drop(*ATTRIBUTES[name]) for name, d in [("dim_customer", dim_customer), ("dim_product", dim_product)])
    key_sizes = {"dim_customer": estimated_bytes(customers), "dim_product": estimated_bytes(products)}
    keyed = with_measures(join_dimensions(each_delivery(valid), customers, products, valid, key_sizes, policy)).select(*OWN_COLUMNS)
    stored = keyed.select(*[F.col(c).alias(FACT_RENAMES.get(c, c)) for c in OWN_COLUMNS])
    sales = "fact_sales" if customer_join == "sales_area" else "keyed_order_lines"
    store.write(sales, with_order_year(stored), version, partition_by=[FACT_PARTITION])
    large = [name for name, size in sizes.items() if size > policy.broadcast_max_bytes]
    store.write_view("clean_order_lines", clean_lines_query(sales, large), [sales, *ATTRIBUTES], version)
    # The same lines for readers that need no attributes, and so no join.
    store.write_view("sold_lines", f"SELECT {', '.join(map(_own, OWN_COLUMNS))} FROM {{{sales}}} AS sales", [sales], version)
    if customer_join != "sales_area":
        fact = build_fact_sales(store.read("clean_order_lines", version).drop(*KEYS), dim_customer, dim_product, customer_join, policy)
        store.write("fact_sales", with_order_year(fact), version, partition_by=[FACT_PARTITION])
    tables = ["order_lines_latest", "clean_order_lines", "sold_lines", "rejected_order_lines"]
    return tables + STAR_TABLES, {"customer_join": customer_join} | {f"bytes_{name}": str(size) for name, size in sizes.items()}


def clean_lines_query(sales: str, large: list[str]) -> str:
    """SQL for the clean lines of a star: stored sales with the attributes of their customer and material.

    ``large`` names the dimensions that must not be broadcast.
    """
    source = {c: name for name, columns in ATTRIBUTES.items() for c in columns}
    columns = [f"{source[c]}.{c}" if c in source else _own(c) for c in CLEAN_LINE_COLUMNS]
    hint = f"/*+ {MOVED}({', '.join(large)}) */ " if large else ""
    joins = [f"LEFT JOIN {{{name}}} AS {name} ON sales.{key} = {name}.{key}" for name, key in zip(ATTRIBUTES, KEYS)]
    return f"SELECT {hint}{', '.join(columns)} FROM {{{sales}}} AS sales {' '.join(joins)}"


def _own(column: str) -> str:
    return f"sales.{FACT_RENAMES.get(column, column)} AS {column}"


def write_star(
    store: TableStore,
    extracts: Extracts,
    version: str,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
    **attributes: str,
) -> Star:
    """Build the star of an export snapshot, write every table as ``version`` and publish it."""
    tables, facts = write_star_tables(store, extracts, version, customer_join, policy)
    store.commit(version, tables, **facts, **attributes)
    return read_star(store, version)


def refresh_star(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
    fingerprint: str | None = None,
) -> Star:
    """Full refresh: extracts in, a new published star version out."""
    extracts = read_extracts(spark, source_dir)
    attrs = {"source": source_dir}
    if fingerprint is not None:
        attrs["fingerprint"] = fingerprint
    return write_star(store, extracts, new_version(), customer_join, policy, **attrs)


def read_star(store: TableStore, version: str | None = None) -> Star:
    """Read a published star with its fixed schemas (the latest when no version is given)."""
    version = version or store.latest()
    if version is None:
        raise FileNotFoundError(f"No published star in {store.root}")
    tables = {name: store.read(name, version, STAR_SCHEMAS[name]) for name in STAR_TABLES[:3]}
    fact_schema = StructType([*STAR_SCHEMAS["fact_sales"].fields, StructField(FACT_PARTITION, IntegerType())])
    fact = store.read("fact_sales", version, fact_schema)
    sizes = {}
    manifest = store.manifest()
    if manifest is not None:
        wanted = [c for c in manifest.columns if c.startswith("bytes_")]
        row = manifest.where(F.col("version") == version).select(*wanted).first() if wanted else None
        if row is not None:
            sizes = {k.removeprefix("bytes_"): int(v) for k, v in row.asDict().items() if v is not None}
    return Star(tables["dim_customer"], tables["dim_product"], tables["dim_date"], fact, version, sizes)


def source_store(spark: SparkSession, area: str, source_dir: str) -> TableStore:
    """The table store of one area (warehouse, staging, exports ...) for one source folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore.in_shared_folder(spark, area, key)


def star_for_source(
    spark: SparkSession,
    source_dir: str,
    customer_join: str = "sales_area",
    policy: JoinPolicy = DEFAULT_POLICY,
) -> Star:
    """The published star of an export snapshot, built only if it does not exist yet."""
    store = source_store(spark, "warehouse", source_dir)
    try:
        fingerprint = snapshot_fingerprint(spark, source_dir)
    except AnalysisException:
        read_extracts(spark, source_dir)  # names every extract that is missing
        raise
    known = (id(spark), store.root, fingerprint, customer_join)
    if known in _PUBLISHED:
        return _PUBLISHED[known]
    version = store.latest(fingerprint=fingerprint, customer_join=customer_join)
    if version is not None:
        star = read_star(store, version)
    else:
        extracts = read_extracts(spark, source_dir)
        star = write_star(store, extracts, new_version(), customer_join, policy, source=source_dir, fingerprint=fingerprint)
    _PUBLISHED[known] = star
    return star


def published_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """A table stored with the published star of this snapshot, if one exists.

    The refresh stores the current order lines (``order_lines_latest``), the
    clean lines (``clean_order_lines``, or ``sold_lines`` without attributes of
    their masters) and the quarantine (``rejected_order_lines``) beside the star.  Jobs that need them read the
    stored table instead of recomputing it; when no star has been built from
    these exact files, this returns None and nothing is built.
    """
    store = source_store(spark, "warehouse", source_dir)
    fingerprint = snapshot_fingerprint(spark, source_dir)
    known = (id(spark), store.root, fingerprint, "sales_area")
    version = _PUBLISHED[known].version if known in _PUBLISHED else store.latest(fingerprint=fingerprint)
    if version is None:
        return None
    return store.read(name, version).drop(DELIVERIES, *KEYS)


# Stars already looked up in this process, by session, store, snapshot and mode.
# A changed snapshot has another fingerprint; a refresh removes the entries of its store.
_PUBLISHED: dict[tuple, Star] = {}


def forget_published(store: TableStore) -> None:
    """Look stars of this store up anew, after another version has been published."""
    for known in [k for k in _PUBLISHED if k[1] == store.root]:
        del _PUBLISHED[known]


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact's published columns, without its storage partition column."""
    return fact.select(*FACT_COLUMNS)
