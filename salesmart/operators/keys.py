"""Dense surrogate keys computed without a single-task step.

Members are range-partitioned and sorted on the key order, each partition
numbers its rows locally, and a table with one row per partition supplies
the offsets.  The ranged members are checkpointed to the shared folder before
numbering, so a lost executor cannot renumber a partition differently.
Keys depend only on the member values, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import MOVED
from salesmart.sources.storage import ensure_checkpoint_dir


def _sort_order(columns: list[str]):
    return [F.col(c).asc_nulls_first() for c in columns]


def dense_keys(
    members: DataFrame,
    order: list[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number distinct ``members`` from ``start`` upward in ascending ``order``.

    NULLs sort first and text sorts by Unicode code point.  ``members`` must be
    distinct over ``order`` (the total order that makes keys reproducible).
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small dimension; merged partitions stay in key order.
    if partitions:
        ranged = members.repartitionByRange(partitions, *_sort_order(order))
    else:
        ranged = members.repartitionByRange(*_sort_order(order))
    ranged = (
        ranged.sortWithinPartitions(*_sort_order(order))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: its size and the first position it holds.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    key_value = F.lit(start).cast("long") + F.col("_offset") + (F.col("_pos") - F.col("_first"))
    return numbered.select(key_value.alias(key), *members.columns)


def append_keys(
    existing: DataFrame,
    candidates: DataFrame,
    order: list[str],
    key: str,
) -> DataFrame:
    """Keep existing members and keys; key members not yet present after the largest key.

    Member equality compares all ``order`` columns with NULLs equal.  Members
    that are no longer seen keep their row, so keys are never reused.
    """
    fresh = candidates.select(*order).distinct().alias("fresh")
    known = existing.select(*order).alias("known")
    cond = None
    for c in order:
        part = F.col(f"fresh.{c}").eqNullSafe(F.col(f"known.{c}"))
        cond = part if cond is None else cond & part
    new_members = fresh.join(known.hint(MOVED), cond, "left_anti").select(*order)
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"]
    appended = dense_keys(new_members, order, key, start=int(top) + 1)
    return existing.select(key, *order).unionByName(appended.select(key, *order))
