"""The Merkle manifest against plain hashing, on rows made up for these tests."""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def rise(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings before and after it, computed without any layout."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            other = nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
            steps[leaf].append((other, "") if k % 2 else ("", other))
        nodes, at = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], steps


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_equal_plain_hashing(spark, height):
    rows = [(k * 7 % 53, f"text {k}", lang) for k in range(53) for lang in ("en", None, "é") if k < 37 or lang == "en"]
    rows += [(5, "text 5", "one"), (None, "", "two"), (3, None, "two"), (3, None, "two")]
    docs = spark.createDataFrame(rows, "id long, proof string, tree string").withColumn("leaf", merkle.record_digest("id", "proof", "tree"))
    manifest = merkle.build(docs, id_col="id", group_col="tree", digest_col="leaf", height=height)
    got = sorted((r["tree"] or "", -1 if r["id"] is None else r["id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in merkle.proofs(manifest).collect())

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    ordered = sorted(((lang or "", -1 if k is None else k, leaf((k, text, lang))) for k, text, lang in rows))
    groups = [list(group) for _, group in groupby(ordered, key=lambda r: r[0])]
    trees = [rise([r[2] for r in group]) for group in groups]
    root, above = rise([top for top, _ in trees])
    want = [(*r, top, root, steps[k] + above[g]) for g, (group, (top, steps)) in enumerate(zip(groups, trees)) for k, r in enumerate(group)]
    assert got == sorted(want)


def test_only_unchanged_records_fold_to_the_root(spark):
    docs = spark.range(10).select("id", F.lit("g").alias("g"), merkle.record_digest("id").alias("leaf"))
    checked = merkle.proofs(merkle.build(docs, id_col="id", group_col="g", digest_col="leaf"))
    changed = F.when(F.col("id") == 4, merkle.record_digest(F.col("id") + 1)).otherwise(F.col("leaf"))
    rows = checked.select("id", (merkle.folded(changed, F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert {r["id"] for r in rows if not r["ok"]} == {4} and len(rows) == 10


def test_no_records(spark):
    docs = spark.createDataFrame([], "id long, g string, leaf string")
    manifest = merkle.build(docs, id_col="id", group_col="g", digest_col="leaf")
    assert manifest.root is None and merkle.proofs(manifest).collect() == []


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([merkle.address(levels, depth, np.arange(1 << depth)) for depth in range(levels)])
    assert sorted(places.tolist()) == list(range((1 << levels) - 1))
