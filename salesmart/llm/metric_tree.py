"""Exact search for the vectors with the largest inner products, by M-trees.

Inner products obey no triangle inequality, so every vector gets one more
coordinate that makes all of them equally long; a query gets a zero there.
The larger the inner product, the smaller then the Euclidean distance.

Spark deals the vectors to cells around a bounded sample of them and cuts
large cells into parts; one task builds the tree of each part.  A tree's pages
hold entries around a centre, with each entry's distance to it and the radius
of what lies below.  A query visits pages from the nearest on and stops where
nothing closer than its k-th neighbour can lie; stored distances rule out most
entries of clustered data before anything is computed.

Queries first search one part of the cell they fall in.  What they find there
bounds the search in all other parts, and cells out of reach are left out.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

# Inner products are exact in doubles up to here.
LARGEST = 2.0**53


def whole_numbers(vector: str, factor: int) -> Column:
    """``floor(factor * x)`` of every component; NULL for vectors that are NULL or have a NULL or non-finite one."""
    wide = F.transform(vector, lambda x: x.cast("double") * factor)
    usable = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List values as rows; missing components at their ends count as zero."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


@dataclass(frozen=True)
class Space:
    """Vectors of ``width`` components and a squared length of up to ``square``."""

    width: int
    square: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, self.square - np.einsum("ij,ij->i", vectors, vectors))
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def distance(self, products: np.ndarray, square: float | np.ndarray) -> np.ndarray:
        """Distance of lifted vectors from one of squared length ``square``, by their inner products with it."""
        return np.sqrt(np.maximum(0, self.square + square - 2 * products))

    @property
    def margin(self) -> float:
        """More than all rounding of distances."""
        return 1e-5 * self.square**0.5


@dataclass(frozen=True)
class Tree:
    """Pages in flat arrays.  A page's entries are the pages or, in a leaf, the rows from ``first`` to ``last``."""

    vectors: np.ndarray  # lifted rows in page order
    rows: np.ndarray  # where each stood at first
    row_apart: np.ndarray  # distance from the centre of the row's page
    centres: np.ndarray
    radius: np.ndarray
    apart: np.ndarray  # distance from the centre of the page above
    is_leaf: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, space: Space, page: int = 256) -> "Tree":
        def away(rows: np.ndarray, centre: int) -> np.ndarray:
            return space.distance(vectors[rows] @ vectors[centre], space.square)

        everything = np.arange(len(vectors))
        pages, order, row_apart, placed = [(everything, 0, 0.0)], [], [], 0
        facts = []
        for rows, centre, apart in pages:  # grows while it is read
            distance = away(rows, centre)
            leaf = rows.size <= page
            first = placed if leaf else len(pages)
            if leaf:
                order.append(rows)
                row_apart.append(distance)
                placed += rows.size
            else:
                seeds = rows[np.linspace(0, rows.size - 1, min(64, -(-rows.size // page)), dtype=int)]
                nearest = np.argmax(vectors[rows] @ vectors[seeds].T, axis=1)
                groups = [rows[nearest == k] for k in range(seeds.size)]
                if max(g.size for g in groups) == rows.size:  # all alike
                    groups = np.array_split(rows, seeds.size)
                for group in groups:
                    if group.size:
                        middle = group[np.argmax(vectors[group] @ vectors[group].mean(axis=0))]
                        pages.append((group, middle, float(away(np.array([middle]), centre)[0])))
            facts.append((centre, distance.max(initial=0), apart, leaf, first, placed if leaf else len(pages)))
        centre, *rest = map(np.array, zip(*facts))
        order = np.concatenate(order)
        return cls(vectors[order], order, np.concatenate(row_apart), vectors[centre], *rest)

    def search(self, query: np.ndarray, k: int, least: float, excluded: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` largest products of at least ``least``, more if the last are equal, and the products."""
        square = float(query @ query)

        def reach() -> float:
            return np.inf if least == -np.inf else float(space.distance(least, square)) + space.margin

        found, products = np.empty(0, np.int64), np.empty(0)
        limit, start = reach(), float(space.distance(self.centres[0] @ query, square))
        waiting = [(start - self.radius[0], 0, start)]
        while waiting and waiting[0][0] <= limit:
            _, page, distance = heapq.heappop(waiting)
            entries = slice(self.first[page], self.last[page])
            if self.is_leaf[page]:
                at = np.flatnonzero(np.abs(distance - self.row_apart[entries]) <= limit) + entries.start
                near = self.vectors[at] @ query
                better = (near >= least) & ~excluded[self.rows[at]]
                if better.any():
                    found, products = np.append(found, self.rows[at[better]]), np.append(products, near[better])
                    if products.size >= k:
                        least = max(least, np.partition(products, -k)[-k])
                        kept = products >= least
                        found, products, limit = found[kept], products[kept], reach()
            else:
                at = np.flatnonzero(np.abs(distance - self.apart[entries]) - self.radius[entries] <= limit) + entries.start
                distances = space.distance(self.centres[at] @ query, square)
                for lower, entry, away in zip((distances - self.radius[at]).tolist(), at.tolist(), distances.tolist()):
                    if lower <= limit:
                        heapq.heappush(waiting, (lower, entry, away))
        return found, products


def _search_parts(asked: DataFrame, trees: DataFrame, k: int, space: Space, ids: tuple[str, str], slices: int) -> DataFrame:
    """The best rows of each part for the queries ``(query_id, query, least, part)`` that ask it."""

    def search(queries: pa.Table, tree: pa.Table) -> pa.Table:
        rows, which, products = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        tree_ids = pa.concat_arrays(pa.ipc.open_stream(tree.column("ids")[0].as_py()).read_all().column(0).chunks)
        own_tree = pickle.loads(tree.column("tree")[0].as_py())
        numbers = {value: [] for value in queries.column("query_id").to_pylist()}
        for row, value in enumerate(tree_ids.to_pylist()):
            if value in numbers:
                numbers[value].append(row)
        excluded = np.zeros(len(tree_ids), bool)
        vectors = np.hstack([matrix(queries.column("query"), space.width), np.zeros((queries.num_rows, 1))])
        least = queries.column("least").to_numpy()
        for number, query_id in enumerate(queries.column("query_id").to_pylist()):
            excluded[numbers[query_id]] = True
            found, scores = own_tree.search(vectors[number], k, least[number], excluded, space)
            excluded[numbers[query_id]] = False
            if found.size > k:  # ties: the smaller ids
                ranked = pa.table({"score": scores, "id": tree_ids.take(pa.array(found))})
                best = pc.sort_indices(ranked, [("score", "descending"), ("id", "ascending")])[:k].to_numpy()
                found, scores = found[best], scores[best]
            rows.append(found)
            which.append(np.full(found.size, number))
            products.append(scores)
        return pa.table(
            {
                "query_id": queries.column("query_id").take(pa.array(np.concatenate(which))),
                "id": tree_ids.take(pa.array(np.concatenate(rows))),
                "score": np.concatenate(products).astype(np.int64),
            }
        )

    sliced = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)))
    needed = sliced.select("part", F.col("slice").alias("for_slice")).distinct().join(trees, "part").withColumnRenamed("part", "of_part")
    return (
        sliced.groupBy("part", "slice").cogroup(needed.groupBy("of_part", "for_slice")).applyInArrow(search, f"query_id {ids[0]}, id {ids[1]}, score long")
    )


def largest_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str,
    vector_col: str,
    part_rows: int = 8192,
    max_cells: int = 256,
    slice_rows: int = 4096,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` candidates with the largest inner product.

    Vectors are lists of whole numbers.  Ties go to the smaller id, and a
    candidate with the query's own id is left out.  Rows with a NULL id or
    vector take no part; repeated candidates each do, and of several queries
    with one id the smallest vector is asked.  Shorter vectors count as filled
    up with zeros.  Vectors too long for exact products raise an error.
    """
    data = candidates.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id is not null and vector is not null")
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("query")).where("query_id is not null and query is not null")
    asked = stored(asked.groupBy("query_id").agg(F.min("query").alias("query")))
    ids = asked.schema["query_id"].dataType.simpleString(), data.schema["id"].dataType.simpleString()

    def measures(rows: DataFrame, vector: str) -> tuple:
        square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return rows.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(0)), F.coalesce(F.max(square), F.lit(0.0))).first()

    (count, width, square), (n_queries, query_width, query_square) = measures(data, "vector"), measures(asked, "query")
    if max(square, query_square) >= LARGEST:
        raise ValueError("vectors are too long for exact inner products")
    space = Space(max(width, query_width), square)
    wanted = min(max_cells, -(-count // part_rows))
    centres = data.orderBy(F.xxhash64("id"), "id", "vector").limit(wanted).select("vector").toArrow()
    centres = space.lifted(matrix(centres.column("vector"), space.width))

    def nearest(batch: pa.RecordBatch) -> np.ndarray:
        return space.lifted(matrix(batch.column("vector"), space.width)) @ centres.T

    def deal(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                products = nearest(batch)
                cell = products.argmax(axis=1)
                apart = space.distance(products[np.arange(cell.size), cell], space.square)
                yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(apart)], names=["id", "vector", "cell", "apart"])

    dealt = stored(data.mapInArrow(deal, f"id {ids[1]}, vector array<long>, cell long, apart double"))
    sizes = {r["cell"]: (r["n"], r["radius"]) for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()}
    parts = np.array([-(-sizes.get(c, (0, 0))[0] // part_rows) for c in range(wanted)], np.int64)
    radius = np.array([sizes.get(c, (0, 0.0))[1] for c in range(wanted)])
    first_part = np.concatenate(([0], np.cumsum(parts)))

    def grow(part: pa.Table) -> pa.Table:
        tree = Tree.of(space.lifted(matrix(part.column("vector"), space.width)), space)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.select(["id"]).schema) as writer:
            writer.write_table(part.select(["id"]).combine_chunks())
        return pa.table({"part": part.column("part")[:1], "ids": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    of_cell = F.array(*(F.lit(int(n)) for n in parts)) if wanted else F.array(F.lit(1))
    starts = F.array(*(F.lit(int(n)) for n in first_part))
    at_cell = F.col("cell").cast("int") + 1
    part = F.element_at(starts, at_cell) + F.pmod(F.xxhash64("id"), F.element_at(of_cell, at_cell))
    trees = stored(dealt.select(part.alias("part"), "id", "vector").groupBy("part").applyInArrow(grow, "part long, ids binary, tree binary"))

    def route(home_only: bool):
        """Send queries to one part of the cell around them, or to all other parts within reach."""

        def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stream:
                vectors = matrix(batch.column("query"), space.width)
                squares = np.einsum("ij,ij->i", vectors, vectors)[:, None]
                distance = space.distance(vectors @ centres[:, :-1].T, squares)
                distance[:, parts == 0] = np.inf
                cell = distance.argmin(axis=1)
                home = first_part[cell] + batch.column("spread").to_numpy() % parts[cell]
                if home_only:
                    rows, to = np.arange(cell.size), home
                else:
                    least = batch.column("least").to_numpy()[:, None]
                    limit = np.where(np.isinf(least), np.inf, space.distance(np.where(np.isinf(least), 0, least), squares) + space.margin)
                    is_near = np.repeat(distance - radius <= limit, parts, axis=1)
                    is_near[np.arange(cell.size), home] = False
                    rows, to = np.nonzero(is_near)
                sent = batch.select(["query_id", "query", "least"]).take(pa.array(rows))
                yield pa.record_batch([*sent.columns, pa.array(to)], names=["query_id", "query", "least", "part"])

        return run

    def searched(queries: DataFrame, home_only: bool) -> DataFrame:
        spread = F.pmod(F.xxhash64("query_id"), F.lit(1 << 31)).alias("spread")
        sent = queries.select("query_id", "query", "least", spread).mapInArrow(
            route(home_only), f"query_id {ids[0]}, query array<long>, least double, part long"
        )
        return stored(_search_parts(sent, trees, k, space, ids, max(1, -(-n_queries // slice_rows))))

    if not count:
        found = asked.select("query_id", F.lit(None).cast(ids[1]).alias("id"), F.lit(0).cast("long").alias("score")).where("false")
    else:
        nothing = F.lit(float("-inf"))
        near = searched(asked.withColumn("least", nothing), True)
        least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(nothing).alias("least"))
        found = near.union(searched(asked.join(least, "query_id", "left").fillna(float("-inf"), ["least"]), False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
