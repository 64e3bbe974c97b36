"""Merkle manifest of a dataset: one root digest for all records, and a proof for each.

Records are ordered within their group and hashed.  Every two neighbours are
hashed to their parent, level by level, up to one digest for each group; the
groups' digests form a tree of their own.

A tree is stored as aligned subtrees of a bounded height, each built by one task; the digests at their tops are the leaves of the next layer of
subtrees.  Inside a subtree the nodes lie in van Emde Boas order: the upper
half of its levels comes first, then one by one the subtrees below it, each in
the same order.  A path from leaf to top so touches few stretches of memory,
whatever their size.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesmart.llm.common import stored
from salesmart.operators.joins import sized_join
from salesmart.operators.keys import dense_keys

# The digests to put before and after a node's own before hashing; one or both are empty.
STEP = "struct<before:string,after:string>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record's values, each as byte count, colon and text, or a dash if NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]).cast("binary"), 256))


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Place of the nodes ``index`` at a depth of a tree of so many levels, in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, below = levels - upper, depth - upper
    tree, inside = index >> below, index & ((1 << below) - 1)
    return (1 << upper) - 1 + tree * ((1 << lower) - 1) + address(lower, below, inside)


@lru_cache(maxsize=64)
def addresses(height: int) -> list[np.ndarray]:
    """Places of all nodes, level by level from the leaves up."""
    return [address(height + 1, depth, np.arange(1 << depth)) for depth in range(height, -1, -1)]


def build_subtree(leaves: list[str], height: int) -> tuple[np.ndarray, str]:
    """All nodes in van Emde Boas order, and the top one.  The last of an odd number is hashed alone."""
    places = addresses(height)
    nodes = np.zeros((2 << height) - 1, "S64")
    nodes[places[0][: len(leaves)]] = leaves
    for place in places[1:]:
        leaves = [hashlib.sha256("".join(leaves[k : k + 2]).encode()).hexdigest() for k in range(0, len(leaves), 2)]
        nodes[place[: len(leaves)]] = leaves
    return nodes, leaves[0]


def siblings(nodes: np.ndarray, height: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For the first ``count`` leaves the digests before and after each node on the way up, one column a level."""
    before, after = np.zeros((2, count, height), "S64")
    index = np.arange(count)
    for level, place in enumerate(addresses(height)[:-1]):
        beside = nodes[place[index ^ 1]]  # empty if there is none
        before[:, level] = np.where(index & 1, beside, b"")
        after[:, level] = np.where(index & 1, b"", beside)
        index = index >> 1
    return before, after


def _steps(before: np.ndarray, after: np.ndarray) -> pa.Array:
    rows, levels = before.shape
    text = [pa.array(side.ravel().tolist(), pa.binary()).cast(pa.string()) for side in (before, after)]
    ends = pa.array(np.arange(rows + 1, dtype=np.int32) * levels)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(text, ["before", "after"]))


def _leaf_proofs(subtree: dict) -> pa.Array:
    """Proofs of a subtree's leaves: their steps inside it, then those of its top."""
    count = subtree["count"]
    inside = siblings(np.frombuffer(subtree["nodes"], "S64"), subtree["height"], count)
    above = [np.array([[s[side].encode() for s in subtree["proof"]]], "S64").reshape(1, -1) for side in ("before", "after")]
    return _steps(*(np.hstack([a, np.repeat(b, count, axis=0)]) for a, b in zip(inside, above)))


def _layer(nodes: DataFrame, height: int) -> DataFrame:
    """Subtrees over nodes ``(tree, size, position, digest)``, with the digest at their ``top``."""

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        own_height = min(height, (part.column("size")[0].as_py() - 1).bit_length())
        data, top = build_subtree(part.column("digest").to_pylist(), own_height)
        same = {name: part.column(name)[:1] for name in ("tree", "size", "subtree")}
        return pa.table(same | {"height": [own_height], "count": [part.num_rows], "nodes": pa.array([data.tobytes()], pa.binary()), "top": [top]})

    placed = nodes.select("tree", "size", F.shiftright("position", height).alias("subtree"), "position", "digest")
    built = placed.groupBy("tree", "subtree").applyInArrow(
        build, "tree long, size long, subtree long, height long, count long, nodes binary, top string"
    )
    return stored(built.withColumn("is_whole", F.col("size") <= 1 << height))


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Layers of subtrees from the leaves up, until every tree has one top."""
    layers = [_layer(nodes, height)]
    while not (parts := layers[-1].where("not is_whole")).isEmpty():
        size = F.shiftright(F.col("size") + (1 << height) - 1, height)
        layers.append(_layer(parts.select("tree", size.alias("size"), F.col("subtree").alias("position"), F.col("top").alias("digest")), height))
    return layers


def _leaves_with_proofs(subtrees: DataFrame, height: int) -> DataFrame:
    """``(tree, position, proof)`` for every leaf of subtrees that have the proof of their top."""

    def each(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for subtree in batch.to_pylist():
                count, first = subtree["count"], subtree["subtree"] << height
                columns = [np.full(count, subtree["tree"]), np.arange(first, first + count), _leaf_proofs(subtree)]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["tree", "position", "proof"])

    return subtrees.mapInArrow(each, f"tree long, position long, proof array<{STEP}>")


def _with_proofs(layers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest layer, each subtree with the proof of its top.  ``tops`` is ``(tree, proof)``."""
    proven = None
    for layer in reversed(layers):
        here = layer.where("is_whole").join(tops, "tree")
        if proven is not None:
            above = _leaves_with_proofs(proven, height).withColumnRenamed("position", "subtree")
            here = here.unionByName(layer.where("not is_whole").join(above, ["tree", "subtree"]))
        proven = here
    return proven


@dataclass(frozen=True)
class Manifest:
    """The order of the records and the stored subtrees above them; ``root`` is NULL without records."""

    leaves: DataFrame  # record, tree, size (of the tree), position, digest
    layers: list[DataFrame]
    groups: DataFrame  # tree, subroot
    group_layers: list[DataFrame]
    root: str | None
    height: int


def build(records: DataFrame, *, id_col: str, group_col: str, digest_col: str, height: int = 12) -> Manifest:
    """Manifest of records by their digests in ``digest_col``, in subtrees of up to ``2**height`` leaves.

    Groups are ordered by ``group_col`` and records within them by ``id_col``,
    NULL first and text by code point; records with equal ids follow their
    digests, and repeated ones each have a leaf.  All columns of ``records``
    are kept for :func:`proofs`, so leave out what it need not return.
    """
    keyed = records.select(
        F.struct("*").alias("record"), F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest")
    )
    numbered = dense_keys(stored(keyed), ["group", "id", "digest"], "number", start=0)
    sizes = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = stored(dense_keys(stored(sizes), ["group"], "tree", start=0))
    leaves = sized_join(numbered, groups, ["group"], "inner", null_safe=True, skew_column="group", spread_by=["number"]).select(
        "record", "tree", "size", (F.col("number") - F.col("first")).alias("position"), "digest"
    )
    layers = _layers(leaves.drop("record"), height)
    subroots = stored(reduce(DataFrame.union, (layer.where("is_whole").select("tree", F.col("top").alias("digest")) for layer in layers)))
    one_tree, size = F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size")
    group_layers = _layers(subroots.select(one_tree, size, F.col("tree").alias("position"), "digest"), height)
    root = group_layers[-1].select("top").first()
    return Manifest(leaves, layers, subroots.withColumnRenamed("digest", "subroot"), group_layers, root["top"] if root else None, height)


def proofs(manifest: Manifest) -> DataFrame:
    """Every record with ``subroot``, ``root`` and ``proof``, the steps from its digest to the root.

    ``folded(digest, "proof")`` gives the root back only for the digest that
    the record had when the manifest was built.  Columns of the records with
    one of those three names are replaced.
    """

    def each_record(records: pa.Table, subtrees: pa.Table) -> pa.Table:
        records = records.sort_by("position")
        columns = {"tree": records.column("tree"), "record": records.column("record").cast(record_type)}
        return pa.table(columns | {"proof": _leaf_proofs(subtrees.to_pylist()[0])})

    height = manifest.height
    whole = manifest.leaves.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(f"array<{STEP}>").alias("proof"))
    groups = _leaves_with_proofs(_with_proofs(manifest.group_layers, whole, height), height).select(F.col("position").alias("tree"), "proof")
    subtrees = _with_proofs(manifest.layers, groups, height)
    leaves = manifest.leaves.select("tree", F.shiftright("position", height).alias("subtree"), "position", "record")
    # Rows come back from Python with every value allowed to be NULL, nested ones included.
    schema = re.sub('"(nullable|containsNull|valueContainsNull)":false', r'"\1":true', leaves.select("tree", "record").schema.json())
    schema = StructType.fromJson(json.loads(schema))
    record = schema["record"].dataType
    record_type = to_arrow_type(record)
    proven = (
        leaves.groupBy("tree", "subtree")
        .cogroup(subtrees.groupBy("tree", "subtree"))
        .applyInArrow(each_record, schema.add("proof", whole.schema["proof"].dataType))
    )
    kept = [F.col("record")[c].alias(c) for c in record.names if c.lower() not in ("subroot", "root", "proof")]
    return proven.join(manifest.groups, "tree").select(
        *kept, "subroot", F.lit(manifest.root).cast("string").alias("root"), "proof"
    )
