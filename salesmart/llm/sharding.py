"""Sharding: put a corpus into shards in random order, by two passes over the data.

The first pass scatters records uniformly into buckets that fit in memory,
using seeded hashes.  The second shuffles each bucket by Fisher-Yates and
writes it.  A record's shard depends on its id and the number of shards only,
and one more shard takes records from the others without moving any between
them.  Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import fresh_name
from salesmart.operators.joins import sized_join
from salesmart.sources.storage import TableStore, new_version

# Bytes counted for a record besides its text.
RECORD_BYTES = 16


def shard_of(record_id: Column, shards: int, seed: int) -> Column:
    """The shard of an id: the last of ``shards`` that has claimed it.

    Shard number n, when it is added, claims each record with probability
    1 / (n + 1), so all shards hold equal shares at any number of them.
    """
    claims = [F.when(F.pmod(F.xxhash64(record_id, F.lit(seed), F.lit(n)), F.lit(n + 1)) == 0, n) for n in range(1, shards)]
    return F.greatest(F.lit(0), F.lit(0), *claims).cast("int")


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def write_shards(
    docs: DataFrame,
    store: TableStore,
    *,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 16 * 1024 * 1024,
    seed: int = 1,
) -> DataFrame:
    """Write ``docs`` as shard folders of ``store`` and return them with ``shard`` and ``slot``.

    ``slot`` counts the records of a shard from 0 in their shuffled order.
    Buckets hold about ``bucket_bytes`` of records; their number grows with
    the data, so a task never holds more than a few buckets.

    NULL ids share one shard; their records, like those of repeated ids, are
    spread over its buckets by their other columns.  NULL texts stay NULL.  A
    column of ``docs`` named like an output column keeps its name, and the
    output column gets underscores before its own.
    """
    total = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    shard, bucket, place = (fresh_name(docs, name) for name in ("shard", "bucket", "place"))
    spread = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    records = docs.select(
        (shard_of(F.col(id_col), shards, seed) * per_shard + F.pmod(spread, F.lit(per_shard))).cast("int").alias("bucket"),
        F.struct(spread.alias("order"), *[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
    )
    # Sorting first makes the shuffled order the same when a lost task runs again.
    buckets = records.repartition(shards * per_shard, "bucket").groupBy("bucket").agg(
        F.shuffle(F.sort_array(F.collect_list("record")), seed).alias("records")
    )
    shuffled = buckets.select("bucket", F.posexplode("records").alias("place", "record")).select(
        *[F.col(f"record.`{c}`") for c in docs.columns],
        (F.col("bucket") / per_shard).cast("int").alias(shard),
        F.col("bucket").alias(bucket),
        F.col("place").alias(place),
    )
    version = new_version()
    store.write("shards", shuffled.sortWithinPartitions(shard, bucket, place), version, partition_by=[shard])
    store.commit(version, ["shards"])
    written = store.read("shards", version, shuffled.schema)
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy(shard, bucket).count()
    slot, start = fresh_name(docs, "slot"), fresh_name(docs, "start")
    starts = sizes.select(F.col(bucket), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(start))
    return sized_join(written, starts, [bucket], "inner").select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col(shard), (F.col(start) + F.col(place)).cast("long").alias(slot)
    )
