"""Reading the four ERP extracts.

An extract lives at ``<source_dir>/<name>.parquet`` (a file or a folder of
parts).  Landed CSV folders, as written by :mod:`salesmart.sources.csv_io`,
can be read back with :func:`read_landed_extracts`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from salesmart.schemas import EXTRACT_SCHEMAS
from salesmart.sources.csv_io import read_csv_folder


@dataclass(frozen=True)
class Extracts:
    """The four raw extracts of one export snapshot."""

    customers: DataFrame
    materials: DataFrame
    orders: DataFrame
    fulfillment: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "erp_customers": self.customers,
            "erp_materials": self.materials,
            "erp_orders": self.orders,
            "erp_fulfillment": self.fulfillment,
        }

    def replace(self, **changes: DataFrame) -> "Extracts":
        values = {
            "customers": self.customers,
            "materials": self.materials,
            "orders": self.orders,
            "fulfillment": self.fulfillment,
        }
        values.update(changes)
        return Extracts(**values)


class MissingExtractsError(FileNotFoundError):
    """Raised once, naming every extract that could not be found."""


class MissingColumnsError(ValueError):
    """Raised once, naming every required column that the input lacks."""


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def absent_columns(table: DataFrame, wanted: list[str], name: str) -> list[str]:
    """Those of the wanted columns that a table lacks, with the table's name before them."""
    present = {c.lower() for c in table.columns}
    return [f"{name}.{c}" for c in wanted if c.lower() not in present]


def read_tables(spark: SparkSession, source_dir: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Read extracts with their fixed schemas.

    Every path is resolved before any data is read; when some are missing one
    :class:`MissingExtractsError` names all of them.  Files that lack required
    columns raise a :class:`MissingColumnsError` that names every one of them;
    further columns are ignored.
    """
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    absent: list[str] = []
    for name, schema in schemas.items():
        path = extract_path(source_dir, name)
        try:
            frames[name] = spark.read.schema(schema).parquet(path)
            absent += absent_columns(spark.read.parquet(path), schema.fieldNames(), name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                missing.append(extract_path(source_dir, name))
            else:
                raise
    if missing:
        raise MissingExtractsError(f"Missing staging extracts: {missing}")
    if absent:
        raise MissingColumnsError(f"The extracts lack required columns: {', '.join(absent)}")
    return frames


def read_extracts(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> Extracts:
    """Read the four extracts, or those named, as :func:`read_tables` does; the others are empty."""
    frames = read_tables(spark, source_dir, {name: EXTRACT_SCHEMAS[name] for name in names or EXTRACT_SCHEMAS})
    empty = {name: spark.createDataFrame([], schema) for name, schema in EXTRACT_SCHEMAS.items()}
    empty.update(frames)
    return Extracts(
        customers=empty["erp_customers"],
        materials=empty["erp_materials"],
        orders=empty["erp_orders"],
        fulfillment=empty["erp_fulfillment"],
    )


def read_landed_extracts(spark: SparkSession, landing: dict[str, str]) -> Extracts:
    """Read landed CSV folders back by header name and cast to the fixed schemas.

    ``landing`` maps an extract name to its folder.  Columns are selected by
    name, so a reordered header still loads correctly.  All missing folders
    are named in one error, and so are all missing columns.
    """
    frames, missing, absent = {}, [], []
    for name, schema in EXTRACT_SCHEMAS.items():
        try:
            raw = read_csv_folder(spark, landing[name])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            missing.append(landing[name])
            continue
        if lacking := absent_columns(raw, schema.fieldNames(), name):
            absent += lacking
            continue
        frames[name] = raw.select(
            *[
                (F.to_timestamp(F.col(f.name)) if f.name == "extracted_at" else F.col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema.fields
            ]
        )
    if missing:
        raise MissingExtractsError(f"Missing staging extracts: {missing}")
    if absent:
        raise MissingColumnsError(f"The extracts lack required columns: {', '.join(absent)}")
    return Extracts(
        customers=frames["erp_customers"],
        materials=frames["erp_materials"],
        orders=frames["erp_orders"],
        fulfillment=frames["erp_fulfillment"],
    )
