"""Size-checked and skew-aware equi-joins.

A side is broadcast only after an aggregate over it has proven its size to
be under a limit.  Otherwise both sides are shuffled, by a join hint: Spark
would judge by the files, and a sorted dimension takes far less space there
than in memory.  Values of the skew column that are frequent on the large side
(found in one pass with ``DataFrame.stat.freqItems``) are salted: their
large-side rows are spread over ``salt_buckets`` tasks and the matching
small-side rows are copied to each bucket.  Rows without a value are spread
likewise.  Other values keep a single bucket, so the small side only grows by
the copies of a bounded number of hot values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType


@dataclass(frozen=True)
class JoinPolicy:
    """Limits used to choose a join strategy.

    ``broadcast_max_bytes`` bounds the estimated payload of a broadcast side,
    of which the driver holds several times as much while it builds the table;
    ``hot_share`` is the share of large-side rows from which a value is salted;
    ``salt_buckets`` is the number of tasks a hot value is spread over.
    """

    broadcast_max_bytes: int = 32 * 1024 * 1024
    hot_share: float = 0.01
    salt_buckets: int = 32


DEFAULT_POLICY = JoinPolicy()

# Join hint for a side that may be too large to broadcast, however small its files are.
MOVED = "merge"


def estimated_bytes(df: DataFrame) -> int:
    """Estimated in-memory payload of a DataFrame: text and nested values by their length, 8 bytes per other value."""
    parts = [F.lit(0).cast("long")]
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long"))
        elif isinstance(field.dataType, (ArrayType, BinaryType, MapType, StructType)):
            size = F.octet_length(F.col(field.name) if isinstance(field.dataType, BinaryType) else F.col(field.name).cast("string"))
            parts.append(F.coalesce(size, F.lit(0)).cast("long"))
        else:
            parts.append(F.lit(8).cast("long"))
    width = reduce(lambda a, b: a + b, parts) + F.lit(16)
    row = df.agg(F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(row["b"])


def frequent_values(df: DataFrame, column: str, share: float) -> list:
    """Values of ``column`` that may occur in at least ``share`` of the rows.

    One pass, no shuffle of the data; the answer may contain false positives
    and has at most about ``1 / share`` entries.
    """
    items = df.select(column).where(F.col(column).isNotNull()).stat.freqItems([column], support=share).first()
    return sorted(v for v in (items[0] if items else []) if v is not None)


def _condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool, prefix: str) -> Column:
    parts = []
    for k in keys:
        lcol, rcol = left[k], right[f"{prefix}{k}"]
        parts.append(lcol.eqNullSafe(rcol) if null_safe else lcol == rcol)
    return reduce(lambda a, b: a & b, parts)


def sized_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skew_column: str | None = None,
    size_probe: DataFrame | None = None,
    skew_probe: DataFrame | None = None,
    spread_by: list[str] | None = None,
    small_bytes: int | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Join ``large`` with ``small`` on equal ``keys`` (the key columns appear once).

    ``size_probe`` is a cheap DataFrame at least as large as ``small`` (the
    raw table it was cleaned from, say) used for the size check;
    ``skew_probe`` a cheap DataFrame holding ``skew_column`` with the large
    side's distribution.  ``spread_by`` names the large-side columns hashed to
    spread a hot value over buckets.  ``small_bytes``, when known (stored with
    a table, say), replaces the size check.
    """
    prefix = "_r_"
    renamed = small.select(*[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in small.columns])
    if small_bytes is None:
        small_bytes = estimated_bytes(size_probe if size_probe is not None else small)
    if small_bytes <= policy.broadcast_max_bytes:
        joined = large.join(F.broadcast(renamed), _condition(large, renamed, keys, null_safe, prefix), how)
        return joined.drop(*[f"{prefix}{k}" for k in keys])

    hot = []
    if skew_column is not None:
        probe = skew_probe if skew_probe is not None else large
        hot = frequent_values(probe, skew_column, policy.hot_share)
    if skew_column is None:
        joined = large.join(renamed.hint(MOVED), _condition(large, renamed, keys, null_safe, prefix), how)
        return joined.drop(*[f"{prefix}{k}" for k in keys])

    buckets = policy.salt_buckets
    # NULL is never among the frequent values, yet may be one: its rows are always spread.
    is_hot_large = F.col(skew_column).isin(hot) | F.col(skew_column).isNull()
    spread = F.xxhash64(*[F.col(c) for c in (spread_by or large.columns)])
    salted_large = large.withColumn("_salt", F.when(is_hot_large, F.pmod(spread, F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    is_hot_small = F.col(f"{prefix}{skew_column}").isin(hot)
    if null_safe:
        is_hot_small = is_hot_small | F.col(f"{prefix}{skew_column}").isNull()
    salted_small = renamed.withColumn(
        "_r__salt",
        F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = _condition(salted_large, salted_small, keys, null_safe, prefix) & (salted_large["_salt"] == salted_small["_r__salt"])
    joined = salted_large.join(salted_small.hint(MOVED), cond, how)
    return joined.drop("_salt", "_r__salt", *[f"{prefix}{k}" for k in keys])
