"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import ensure_checkpoint_dir

# Bytes with A to Z in lower case and everything else as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def id_bucket(id_col: str, buckets: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a fixed split of rows into folds."""
    return F.crc32(F.col(id_col).cast("string")) % F.lit(buckets)


def batches(process: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 1000, max_bytes: int = 8_000_000) -> Callable:
    """A ``mapInArrow`` function that hands ``process`` a bounded part of the rows at a time.

    A part has at most ``rows`` rows and, unless it is a single row, at most
    ``max_bytes`` of text.
    """

    def text_ends(batch: pa.RecordBatch) -> np.ndarray:
        texts = [c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type)]
        sizes = (pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False) for c in texts)
        return np.cumsum(sum(sizes, np.zeros(batch.num_rows, np.int64)))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            ends, start = text_ends(batch), 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right"))))
                yield process(batch.slice(start, stop - start))
                start = stop

    return run
