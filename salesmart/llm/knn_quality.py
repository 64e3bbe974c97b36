"""Quality classifier: labelled texts vote for the texts most similar to them.

A text becomes a histogram of hashed character pairs and of words repeated in
a row.  A truncated singular value decomposition of labelled texts turns such
histograms into short latent-semantic vectors.  The vectors of the labelled
texts are broadcast; every document is compared with all of them by blocked
cosine products, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import id_bucket

# Character pairs share this many hash buckets; the last entry counts words equal to the one before.
TERMS = 1024


def histogram(text: bytes | None) -> np.ndarray:
    """Term counts of one text, dampened and scaled to unit length; zeros without text."""
    text = text or b""
    counts = np.zeros(TERMS + 1)
    for start in range(0, len(text), 1 << 20):  # long texts go through in slices that share one byte
        codes = np.frombuffer(text[start : start + (1 << 20) + 1], np.uint8).astype(np.uint32)
        counts[:TERMS] += np.bincount((codes[:-1] * 331 + codes[1:] * 7) % TERMS, minlength=TERMS)
    words = text.split()
    counts[TERMS] = 4 * sum(map(bytes.__eq__, words, words[1:]))
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled latent-semantic vectors and the projection that makes them."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def project(self, histograms: np.ndarray) -> np.ndarray:
        latent = (histograms - self.centre) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, histograms: np.ndarray, block: int = 256) -> np.ndarray:
        """Share of similarity-weighted votes for label 1, in [0, 1]."""
        out = []
        for start in range(0, len(histograms), block):
            cosine = self.project(histograms[start : start + block]) @ self.vectors.T
            near = np.argpartition(-cosine, min(self.neighbours, cosine.shape[1]) - 1, axis=1)[:, : self.neighbours]
            weight = np.exp(self.sharpness * (np.take_along_axis(cosine, near, 1).astype(float) - 1))
            out.append(np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1))
        return np.concatenate(out) if out else np.empty(0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_per_label: int = 2000,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 10.0,
) -> NeighbourModel:
    """Learn from at most ``sample_per_label`` labelled texts of each label.

    The sample is the rows with the smallest id hashes, so it is the same in
    every run.  Rows without a label, id or text are not used.  Without any
    usable row, or with one label only, every text gets that label's share.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = usable.join(texts.select("id"), "id", "left_semi").dropDuplicates(["id"])
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_per_label)
        sample = part if sample is None else sample.union(part)

    def describe(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            rows = [histogram(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())], names=["id", "label", "terms"])

    # The sample is bounded by its parameter, so it can be broadcast and collected.
    chosen = texts.join(F.broadcast(sample), "id")
    id_type = chosen.schema["id"].dataType.simpleString()
    rows = chosen.select("id", F.col("label").cast("int"), "text").mapInArrow(describe, f"id {id_type}, label int, terms binary")
    found = sorted(rows.dropDuplicates(["id"]).collect(), key=lambda r: r["id"])
    if not found:
        zero = np.zeros(TERMS + 1, np.float32)
        return NeighbourModel(zero, np.zeros((TERMS + 1, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1), 1, sharpness)
    terms = np.stack([np.frombuffer(r["terms"], np.float32) for r in found])
    centre = terms.mean(0)
    values, directions = np.linalg.eigh((terms - centre).T @ (terms - centre))
    projection = directions[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    model = NeighbourModel(centre, projection, np.empty(0), np.array([r["label"] for r in found], float), neighbours, sharpness)
    return NeighbourModel(centre, projection, model.project(terms), model.labels, neighbours, sharpness)


def score(docs: DataFrame, model: NeighbourModel, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per document: its id, ``score`` in [0, 1] and ``predicted``, 1 from ``threshold`` on.

    The score depends on the text alone.  NULL and empty texts are scored like
    any other, repeated rows are all returned and other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in stream:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                terms = np.stack([histogram(t) for t in batch.column("text").to_pylist()])
                yield pa.record_batch([batch.column("id"), pa.array(shared.value.scores(terms), pa.float64())], names=["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scored = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def training_labels(labels: DataFrame, id_col: str = "doc_id", folds: int = 5) -> DataFrame:
    """The labels outside fold 0, which is held out to measure accuracy."""
    return labels.where(id_bucket(id_col, folds) != 0)
