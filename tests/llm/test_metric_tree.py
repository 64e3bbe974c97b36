"""Exact vector search against brute force, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.metric_tree import largest_products, whole_numbers


def vectors(seed: int, rows: int) -> list[tuple[int, list[float] | None]]:
    """Clusters with many equal vectors, and some rows that can't be searched."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 8))
    points = np.round(centres[rng.integers(0, 5, rows)] + 0.1 * rng.normal(size=(rows, 8)), 1)
    points[: rows // 3] = points[0]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8, [3.0]]
    return [*enumerate(points.tolist()), *enumerate(odd, rows)]


@pytest.mark.parametrize("part_rows", [40, 10_000])
def test_search_equals_brute_force(spark, part_rows):
    rows = vectors(1, 700)
    table = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("vector", whole_numbers("vector", 64)).repartition(3)
    found = largest_products(table, table.where("id % 10 = 0"), 7, id_col="id", vector_col="vector", part_rows=part_rows, slice_rows=30)
    usable = {k: np.floor(64 * np.array(v + [0.0] * (8 - len(v)))) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for query in (k for k in usable if k % 10 == 0):
        ranked = sorted((-int(v @ usable[query]), k) for k, v in usable.items() if k != query)[:7]
        want |= {(query, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_few_rows(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [3, 5])], "id long, vector array<long>")
    ask = dict(id_col="id", vector_col="vector")
    assert {tuple(r) for r in largest_products(table, table, 5, **ask).collect()} == {(1, 1, 2, 13), (1, 2, 2, 11), (2, 1, 1, 11)}
    assert largest_products(table.where("false"), table, 5, **ask).collect() == []
    assert largest_products(table, table.where("false"), 5, **ask).collect() == []
    with pytest.raises(ValueError, match="too long"):
        largest_products(table.withColumn("vector", F.array(F.lit(10**9))), table, 5, **ask)
