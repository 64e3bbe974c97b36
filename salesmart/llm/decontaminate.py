"""Benchmark decontamination: find test questions and answers inside training text.

Text is normalised to lower-case words.  Every window of ``window`` words of a
benchmark item (the whole item if it has fewer) becomes one pattern of an
Aho-Corasick automaton, which reads each document once.  Normalising keeps
byte positions, so hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batches

# Words are runs of digits, ASCII letters and all non-ASCII characters; other bytes separate them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

HITS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
)
_HITS_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.list_(pa.string()),
    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Patterns:
    """An automaton over the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[bytes, set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" ".join(words[i : i + window])].add(item_id)
        self.owners = list(owners.values())
        self.lengths = [pattern.count(b" ") + 1 for pattern in owners]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, pattern in enumerate(owners):
            # One character for each byte; the spaces at both ends keep matches on word borders.
            self.automaton.add_word(f" {pattern.decode('latin-1')} ", k)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(end position, pattern number) of every occurrence in a normalised text."""
        return list(self.automaton.iter(text)) if self.owners else []


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character ranges of the original text."""
    is_word = np.concatenate(([False], np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32, [False]))
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]).reshape(-1, 2)
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).reshape(-1, 2)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(chars[edges[a, 0]]), "end": int(chars[edges[b - 1, 1]])} for a, b in runs]


def scan(text: bytes | None, blocks: Iterator[Patterns]) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """Word count, hit words, ids of the items found and the hit ranges of one text."""
    words = words_of(text or b"")
    line = f" {b' '.join(words).decode('latin-1')} "
    gaps = hit = None
    found: set[str | None] = set()
    for patterns in blocks:
        for end, k in patterns.find(line) if words else ():
            if hit is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                hit = np.zeros(len(words), bool)
            last = int(np.searchsorted(gaps, end))
            hit[last - patterns.lengths[k] : last] = True
            found |= patterns.owners[k]
    if hit is None:
        return len(words), 0, [], []
    return len(words), int(hit.sum()), sorted(found - {None}), _spans(text, hit)


def _item_blocks(benchmark: DataFrame, item_id: str, text_col: str, block_bytes: int) -> list[Broadcast]:
    """The benchmark broadcast in blocks of at most about ``block_bytes`` of text."""
    context = benchmark.sparkSession.sparkContext
    blocks, items, held = [], [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_id).cast("string"), F.col(text_col).cast("binary"))
    for name, text in rows.toLocalIterator():
        items.append((name, bytes(text)))
        held += len(text)
        if held >= block_bytes:
            blocks.append(context.broadcast(items))
            items, held = [], 0
    if items or not blocks:
        blocks.append(context.broadcast(items))
    return blocks


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 1_000_000,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``item_ids`` and hit ``spans``.

    Documents are scanned where they lie; nothing is shuffled.  An automaton
    covers at most ``block_bytes`` of benchmark text: a larger benchmark is
    searched block by block, each automaton built anew for every batch, so
    memory stays bounded and no item is left out.

    A NULL or empty text has no words and no hits.  Items without text or
    words match nothing; an item without an id marks words but is not listed;
    repeated items count once.  Other columns of either table are ignored.
    """
    blocks = _item_blocks(benchmark, item_id, item_text, block_bytes)
    cache: list[Patterns] = []

    def process(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        if len(blocks) == 1:
            if not cache:
                cache.append(Patterns(blocks[0].value, window))
            results = [scan(text, cache) for text in texts]
        else:
            results = _merged(texts, blocks, window)
        columns = zip(*results) if results else [[]] * 4
        return pa.record_batch(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, _HITS_TYPES, strict=True)]],
            names=["id", "n_words", "n_hit", "item_ids", "spans"],
        )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(batches(process), f"id {id_type}, {HITS_SCHEMA}").withColumnRenamed("id", id_col)


def _merged(texts: list[bytes | None], blocks: list[Broadcast], window: int) -> list[tuple]:
    """Results over several blocks, with one automaton in memory at a time."""
    merged = [(len(words_of(t or b"")), set(), set()) for t in texts]
    for block in blocks:
        patterns = Patterns(block.value, window)
        for text, (_, items, ranges) in zip(texts, merged, strict=True):
            _, _, found, spans = scan(text, iter([patterns]))
            items.update(found)
            ranges.update((s["start"], s["end"]) for s in spans)
    out = []
    for text, (n_words, items, ranges) in zip(texts, merged, strict=True):
        whole = (text or b"").decode()
        covered = np.zeros(len(whole) + 1, bool)
        for start, end in ranges:
            covered[start:end] = True
        starts = _word_starts(text or b"")
        hit = covered[starts] if ranges else np.zeros(n_words, bool)
        out.append((n_words, int(hit.sum()), sorted(items), _spans(text, hit) if ranges else []))
    return out


def _word_starts(text: bytes) -> np.ndarray:
    """Character positions at which the words of a text begin."""
    is_word = np.concatenate(([False], np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return chars[np.flatnonzero(is_word[1:] & ~is_word[:-1])]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns unchanged."""
    text_col = options.get("text_col", "text")
    marked = find_contamination(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text")),
        benchmark,
        id_col="row",
        **{k: v for k, v in options.items() if k != "text_col"},
    )
    return marked.where(F.col("n_hit") == 0).select("row.*")
