"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are linked exactly.  Two of them that differ in at most
``max_bits`` bits agree in at least two of ``max_bits + 2`` bit blocks, so
equal pairs of blocks bring candidates together.  Inside such a bucket a
pivot table holds each fingerprint's Hamming distance to fixed reference
fingerprints.  Two fingerprints can be no closer than the largest difference
between their distances to one pivot, which discards nearly every pair; the
bits of the survivors are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.common import LOWER, batches, fresh_name, stored
from salesmart.llm.components import component_roots
from salesmart.operators.joins import sized_join

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
# Groups up to this size are compared for a whole batch at once, larger ones each by itself.
SMALL_GROUP = 32


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """Bitwise majority of the XXH64 hashes of a text's word shingles; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    total, counts = 0, np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, 65536), np.uint64)).size:
        total += part.size
        # Bits are added in groups of 128 so that the sums fit one byte.
        padded = np.zeros(-(-part.size // 128) * 128, "<u8")
        padded[: part.size] = part
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 128, 8), axis=2, bitorder="little")
        counts += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every document."""

    def process(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(batches(process), f"id {source.schema['id'].dataType.simpleString()}, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of ``max_bits + 2`` bit blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [(m := a | b) - (1 << 64) * (m >> 63) for a, b in combinations(blocks, 2)]


class _Forest:
    """Links among the rows of a batch; ``root`` holds the first row each is linked to."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
        self.root = np.arange(prints.size)

    def compare(self, i: np.ndarray, j: np.ndarray) -> None:
        """Link those of the row pairs (i, j) that differ in few enough bits."""
        apart = self.root[i] != self.root[j]
        i, j = i[apart], j[apart]
        for k in range(PIVOTS.size):
            if not i.size:
                return
            near = np.abs(self.table[i, k] - self.table[j, k]) <= self.max_bits
            i, j = i[near], j[near]
        near = np.bitwise_count(self.prints[i] ^ self.prints[j]) <= self.max_bits
        i, j = i[near], j[near]
        while i.size:
            a, b = self.root[i], self.root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def link_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints within each group; rows lie in group order."""
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(starts, groups.size))
    linked = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        forest = _Forest(prints[start : start + size], max_bits)
        for low in range(0, size, 256):
            i, j = np.meshgrid(np.arange(low, min(low + 256, size)), np.arange(low, size), indexing="ij")
            forest.compare(i[i < j], j[i < j])
        linked.append((forest.prints, forest.prints[forest.root]))
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    kept, prints = groups[small], prints[small]
    forest, rows = _Forest(prints, max_bits), np.arange(max(0, prints.size - 1))
    for shift in range(1, SMALL_GROUP):
        rows = rows[rows + shift < kept.size]
        rows = rows[kept[rows] == kept[rows + shift]]
        forest.compare(rows, rows + shift)
    linked.append((prints, prints[forest.root]))
    a, b = (np.concatenate(side) for side in zip(*linked, strict=True))
    return a[a != b], b[a != b]


def fingerprint_links(prints: DataFrame, max_bits: int, split_rows: int = 20_000) -> DataFrame:
    """Edges ``(a, b)`` between distinct fingerprints ``fp`` that connect all near ones.

    A bucket of over ``split_rows`` rows is cut into parts, and each pair of
    parts compared in a group of its own, so no task compares more than two.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m")) for k, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("fp", F.explode(masks).alias("b")).select(
        "fp", F.xxhash64("b.k", F.col("fp").bitwiseAND(F.col("b.m"))).alias("bucket")
    )
    hot = stored(keyed.groupBy("bucket").count().where(F.col("count") > split_rows))
    parts = hot.select("bucket", F.ceil(F.col("count") / split_rows).cast("int").alias("parts"))
    if not hot.isEmpty():
        keyed = sized_join(keyed, parts, ["bucket"], skew_column="bucket")
        part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
        others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(F.least(o, part), F.greatest(o, part)))
        pair = F.explode(F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0), F.lit(0)))).otherwise(others))
        keyed = keyed.select("fp", "bucket", pair.alias("pair")).select("fp", F.xxhash64("bucket", "pair").alias("bucket"))

    def link(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2
        for batch in stream:
            columns = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns, strict=True)]
            cut = np.searchsorted(columns[0], columns[0][-1]) if batch.num_rows else 0
            held = [c[cut:] for c in columns]
            if cut:
                yield edges(*[c[:cut] for c in columns])
        if held[0].size:
            yield edges(*held)

    def edges(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = link_groups(buckets, values.view(np.uint64), max_bits)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    placed = keyed.select("bucket", "fp").repartition("bucket").sortWithinPartitions("bucket")
    return placed.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex), ``component_id`` and ``is_first``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits lead to.  ``is_first`` marks the documents holding that id.
    Equal fingerprints are merged before links are searched, so copies cost
    one row however many there are.

    NULL and empty texts have fingerprint zero and are linked like any other.
    A NULL id never names a component that has another id; repeated rows stay.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle_words))
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = component_roots(fingerprint_links(prints, max_bits)).toDF("fp", "root")
    members = roots.union(roots.select("root", "root").distinct())
    named = members.join(prints, "fp")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = stored(named.join(least, "root").select("fp", "component_id"))
    groups = sized_join(prints, linked, ["fp"]).select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        sized_join(rows, groups, ["fp"], skew_column="fp", spread_by=["id"])
        .select(
            F.col("id").alias(id_col),
            F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("is_first"),
        )
    )


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns are kept.  A document is known by its id together with its
    text, so that documents without an id, or with the same one, count each
    for its own group.  NULL ids come after all others.
    """
    key, copies = fresh_name(docs, "first_key"), fresh_name(docs, "copies")
    # Fields of a struct may be NULL, the struct is not, so it can be compared and joined as it is.
    parts = [F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")]
    keyed = docs.withColumn(key, F.struct(*parts))
    firsts = near_duplicates(keyed, id_col=key, text_col=text_col, **options).where("is_first")
    firsts = stored(firsts.groupBy(key).agg(F.count("*").alias(copies)))
    kept = sized_join(keyed, firsts, [key], "inner")
    single, repeated = kept.where(F.col(copies) == 1), kept.where(F.col(copies) > 1)
    return single.union(repeated.dropDuplicates([key])).select(*[F.col(f"`{c}`") for c in docs.columns])
