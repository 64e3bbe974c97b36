"""Versioned table storage in the cluster's shared folder.

Jobs never overwrite or delete a published table.  Each run writes its tables
into a new version folder and then appends one row to the store's manifest;
readers only look at versions that have a manifest row.  A run that stops
midway leaves an unreferenced folder behind and readers keep seeing the
previous version, so a set of tables is published all at once or not at all.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``;
it must be reachable from every executor.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MANIFEST = "_manifest"
# The one row of a stored view.
VIEW = "view_query string, view_tables array<string>"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one that every executor reaches.  Only a session
    running in local mode without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/salesmart/rdd-checkpoints")


def new_version() -> str:
    """A sortable, unique version name: UTC time, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"v{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of versioned tables with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, *parts: str) -> "TableStore":
        return cls(spark, "/".join([shared_root(spark), "salesmart", *parts]))

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def write(
        self,
        name: str,
        df: DataFrame,
        version: str,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> str:
        """Write ``df`` as version ``version`` of table ``name``; return its folder.

        The folder is new for every version, so nothing published is touched.
        """
        path = self.table_path(name, version)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (({"compression": "zstd"} if fmt == "parquet" else {}) | (options or {})).items():
            writer = writer.option(key, value)
        writer.save(path)
        return path

    def read(self, name: str, version: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            return reader.schema(schema).parquet(self.table_path(name, version))
        table = reader.parquet(self.table_path(name, version))
        if table.columns != ["view_query", "view_tables"]:
            return table
        query, tables = table.first()
        return self.spark.sql(query, **{name: self.read(name, version) for name in tables})

    def write_view(self, name: str, query: str, tables: list[str], version: str) -> None:
        """Store a query over other tables of ``version``, each named in braces, that runs whenever ``name`` is read."""
        self.write(name, self.spark.createDataFrame([(query, tables)], VIEW).coalesce(1), version)

    def commit(self, version: str, tables: list[str], **attributes: str) -> None:
        """Publish a version: append its manifest row."""
        row = {"version": version, "tables": ",".join(tables), **attributes}
        cols = sorted(row)
        manifest = self.spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"`{c}` string" for c in cols))
        manifest = manifest.withColumn("committed_at", F.current_timestamp())
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}/{version}")

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(f"{self.root}/{MANIFEST}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest(self, **attributes: str) -> str | None:
        """Latest published version, optionally only among those with given attributes."""
        manifest = self.manifest()
        if manifest is None:
            return None
        for key, value in attributes.items():
            if key not in manifest.columns:
                return None
            manifest = manifest.where(F.col(key) == value)
        row = manifest.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None
