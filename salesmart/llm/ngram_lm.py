"""N-gram language model: score texts with a compact trie of counted word sequences.

Spark counts the words of the training texts and, level by level, the longer
sequences that extend known ones.  Each level of the trie keeps its words in
ascending order below their context, in Elias-Fano code: monotone pointers
mark each context's range, and a word is found there by successor search
relative to the range's start.  Probabilities are discounted, interpolated
with those of the shorter context, and stored in 16 bits.  Tasks memory-map
the levels from the shared folder.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm import mapped
from salesmart.llm.common import stored
from salesmart.llm.elias_fano import EliasFano
from salesmart.sources.storage import new_version, shared_root

# The token that ends every text; white space can't be part of a word.
END = b"\n"
DISCOUNT = 0.75
# Word hashes keep 63 bits, so that they sort alike as signed and unsigned numbers.
# Probabilities are stored as steps of their base-10 logarithm.
STEPS = 4096
# Counted keys on their way to the tasks that build the trie.
RUNS = "part int, steps binary, counts binary"


def quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.ceil(-np.log10(np.maximum(p, 1e-15)) * STEPS), 0, 65535).astype(np.uint16)


def restored(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (-code.astype(np.float64) / STEPS)


def narrow(n: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return n.astype(np.min_scalar_type(n.max(initial=0)))


@dataclass(frozen=True)
class Part:
    """A run of contexts of one trie level with the words that follow them."""

    first: int  # number of the first context
    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray
    counts: np.ndarray  # none in the last level, which no sequence extends

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        contexts, which = np.unique(context, return_inverse=True)
        start, end = (pointer.astype(np.int64) for pointer in self.pointers.following(contexts))
        base = np.where(start > 0, self.words[np.maximum(start - 1, 0)], np.uint64(0))
        return self.words.find(base[which] + word.astype(np.uint64), start[which], end[which])


@dataclass(frozen=True)
class Shared:
    """A stored part of the vocabulary or of a level, its first word hash or context, and the number of entries before it."""

    first: int
    before: int
    stored: mapped.Mapped

    @property
    def value(self):
        return self.stored.value


def runs_of(parts: list[Shared], by: str, ascending: np.ndarray) -> Iterator[tuple[Shared, slice]]:
    """The parts that ascending numbers belong to, by the number each begins with, and where its numbers lie."""
    ends = [*np.searchsorted(ascending, np.array([getattr(part, by) for part in parts[1:]], np.int64)).tolist(), ascending.size]
    for part, start, end in zip(parts, [0, *ends], ends):
        if start < end:
            yield part, slice(start, end)


def hashes_of(words) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)


@dataclass
class Model:
    """Vocabulary and trie levels, in parts that lie in the shared folder."""

    tokens: int
    types: int
    vocabulary: list[Shared]
    levels: list[list[Shared]]
    known: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        """Numbers of different words in the vocabulary, -1 for unknown ones."""
        if len(self.known) > 500_000:
            self.known = {}
        known = self.known
        if new := [w for w in words if w not in known]:
            hashes, ids = hashes_of(new), np.full(len(new), -1, np.int64)
            order = np.argsort(hashes)
            for shared, run in runs_of(self.vocabulary, "first", hashes[order].astype(np.int64)):
                values, _ = shared.value
                asked = order[run]
                found = values.find(hashes[asked], np.zeros(asked.size, np.int64), np.full(asked.size, values.size))
                ids[asked] = np.where(found >= 0, found + shared.before, -1)
            known.update(zip(new, ids.tolist()))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def counts(self, level: int, entries: np.ndarray) -> np.ndarray:
        """Training counts of the entries of a level; level 0 is the vocabulary, -1 an unknown word."""
        entries, which = np.unique(entries, return_inverse=True)
        out = np.zeros(entries.size, np.int64)
        known = int(np.searchsorted(entries, 0))
        for shared, run in runs_of(self.levels[level - 1] if level else self.vocabulary, "before", entries[known:]):
            own = shared.value.counts if level else shared.value[1]
            out[known:][run] = own[entries[known:][run] - shared.before]
        return out[which]

    def lookup(self, level: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair its entry number or -1, its discounted probability and the weight of shorter contexts."""
        # Each different pair is looked up once, in the order in which the level stores them.
        pairs, which = np.unique(np.where(context >= 0, (context << 32) | (word + 1), -1), return_inverse=True)
        context, word = pairs >> 32, (pairs & 0xFFFFFFFF) - 1
        entry, share, backoff = np.full(pairs.size, -1, np.int64), np.zeros(pairs.size), np.ones(pairs.size)
        known = int(np.searchsorted(pairs, 0))
        for shared, run in runs_of(self.levels[level], "first", context[known:]):
            part, here = shared.value, np.arange(known + run.start, known + run.stop)
            here = here[(context[here] >= part.first) & (context[here] < part.first + part.backoffs.size)]
            backoff[here] = restored(part.backoffs[context[here] - part.first])
            asked = here[(word[here] >= 0) & (part.backoffs[context[here] - part.first] > 0)]
            found = part.find(context[asked] - part.first, word[asked])
            asked, found = asked[found >= 0], found[found >= 0]
            entry[asked], share[asked] = found + shared.before, restored(part.probabilities[found])
        return entry[which], share[which], backoff[which]

    def probabilities(self, p: np.ndarray, ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every token after those before it, and its longest context as an entry of the last level.

        ``p`` has the probabilities of the tokens by themselves.
        """
        context = np.concatenate(([end_id], ids[:-1]))
        context[starts] = end_id  # a text begins as if after the end of another
        for level in range(len(self.levels)):
            entry, share, backoff = self.lookup(level, context, ids)
            p = share + backoff * p
            context = np.concatenate(([-1], entry[:-1]))
            context[starts] = -1
        return p, context


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts, as numbers of their different words."""

    words: list[bytes]
    which: np.ndarray
    starts: np.ndarray  # where each text starts

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        # Only ASCII letters and white space matter, so the bytes need not be valid text.
        texts = pc.fill_null(texts, b"").cast(pa.string(), safe=False)
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        which, text = found.indices.to_numpy(), np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
        if b"" in words:  # before or after white space at the edge of a text
            filled = which != words.index(b"")
            which, text = which[filled], text[filled]
        ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1)
        tokens = np.full(which.size + len(texts), len(words))
        tokens[np.arange(which.size) + text] = which
        return cls([*words, END], tokens, np.concatenate(([0], ends[:-1])))


def _groups(batch: pa.RecordBatch, max_bytes: int = 4_000_000) -> Iterator[tuple[int, Tokens]]:
    """Tokens of the texts of a batch, a few megabytes at a time, with the number of the first text."""
    texts, start = batch.column("text"), 0
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = min(int(np.searchsorted(ends, before + max_bytes, "right")) + 1, len(texts))
        yield start, Tokens.of(texts.slice(start, stop - start))
        start = stop


def _counted(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(n, pa.int64())], names=["key", "n"])


def _count_words(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in stream:
        for _, tokens in _groups(batch):
            counts = np.bincount(tokens.which, minlength=len(tokens.words))
            used = np.flatnonzero(counts)
            keys.append(hashes_of(tokens.words)[used].astype(np.int64))
            n.append(counts[used])
            if sum(map(len, keys)) > 1_000_000:
                yield _counted(*_added(keys, n))
                keys, n = keys[:1], n[:1]
    if len(keys) > 1:
        yield _counted(*_added(keys, n))


def _packed(keys: np.ndarray, n: np.ndarray, cuts: list[int], group_bits: int) -> pa.RecordBatch:
    """Ascending keys and their counts as one compressed run for each part.

    Keys go by their bits above the last ``group_bits``; a part ends with the
    keys that equal a cut.
    """
    ends = [*np.searchsorted(keys >> group_bits, np.array(cuts, np.int64), "right").tolist(), keys.size]
    runs = [(part, a, b) for part, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    steps = [zstandard.compress(np.diff(keys[a:b], prepend=0).tobytes()) for _, a, b in runs]
    counts = [zstandard.compress(n[a:b].astype(np.int64).tobytes()) for _, a, b in runs]
    columns = [pa.array([part for part, _, _ in runs], pa.int32()), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())]
    return pa.record_batch(columns, names=["part", "steps", "counts"])


def _pack_words(cuts: list[int]):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            keys, n = (column.to_numpy() for column in batch.columns)
            ascending = np.argsort(keys)
            yield _packed(keys[ascending], n[ascending], cuts, 0)

    return run


def _count_sequences(model: Model, cuts: list[int]):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id = int(model.word_ids([END])[0])
        for batch in stream:
            for _, tokens in _groups(batch, 8_000_000):
                ids = model.word_ids(tokens.words)[tokens.which]
                context = model.probabilities(np.zeros(ids.size), ids, tokens.starts, end_id)[1]
                yield _packed(*np.unique((context[context >= 0] << 32) | ids[context >= 0], return_counts=True), cuts, 32)

    return run


def _word_cuts(words: DataFrame, part_entries: int) -> list[int]:
    """Keys that cut the vocabulary into parts of about equal size."""
    number = -(-words.count() // part_entries)
    return words.agg(F.percentile_approx("key", [k / number for k in range(1, number)])).first()[0] if number > 1 else []


def _added(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, ascending, with their counts added up."""
    keys, n = np.concatenate(keys), np.concatenate(n)
    ascending = np.argsort(keys, kind="stable")
    keys, n = keys[ascending], n[ascending]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n, first)


def _summed(part: pa.Table, pending: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all runs of a part with their counts, of which few more are held at a time than there are different keys."""
    keys, n, held, different = [], [], 0, 0
    for steps, counts in zip(part.column("steps"), part.column("counts")):
        keys.append(np.cumsum(np.frombuffer(zstandard.decompress(steps.as_buffer()), np.int64)))
        n.append(np.frombuffer(zstandard.decompress(counts.as_buffer()), np.int64))
        held += keys[-1].size
        if held > different + max(pending, different):
            summed = _added(keys, n)
            keys, n, held, different = [summed[0]], [summed[1]], summed[0].size, summed[0].size
    return _added(keys, n)


def _build(runs: DataFrame, min_count: int, part_entries: int, build) -> tuple[list[Shared], list[int]]:
    """Add up the runs of each part, then build and store it in a task of its own.

    Also returns the contexts with which the parts of the next level end.  A
    context is followed by no more different words than it has occurrences, so
    none of those parts can get many more than ``part_entries`` sequences.
    """
    folder = f"{shared_root(runs.sparkSession)}/salesmart/language-model/{new_version()}"

    def run(part: pa.Table) -> pa.Table:
        keys, n = _summed(part)
        keys, n = keys[n >= min_count], n[n >= min_count]
        data, ends = [], []
        if keys.size:
            filled = np.cumsum(n)
            ends = [np.unique([*np.searchsorted(filled, np.arange(part_entries, filled[-1], part_entries)), keys.size - 1]).tolist()]
            first, data = build(keys, n)
            data = [pickle.dumps((first, mapped.store(data, folder)))]
        columns = [keys[:1], pa.array([keys.size] * len(data), pa.int64()), pa.array(ends, pa.list_(pa.int64())), pa.array(data, pa.binary())]
        return pa.table(columns, names=["first", "size", "ends", "data"])

    parts = stored(runs.groupBy("part").applyInArrow(run, "first long, size long, ends array<long>, data binary")).collect()
    shared, cuts, before = [], [], 0
    for row in sorted(parts, key=lambda r: r["first"]):
        first, data = pickle.loads(row["data"])
        shared.append(Shared(first, before, data))
        cuts += [before + end for end in row["ends"]]
        before += row["size"]
    if before >= 1 << 31:
        raise OverflowError("a level of the language model holds at most 2,147,483,647 sequences; raise min_count")
    return shared, cuts


def train(
    texts: DataFrame,
    *,
    text_col: str = "text",
    order: int = 2,
    min_count: int = 2,
    part_entries: int = 2_000_000,
) -> Model:
    """Learn from all texts: every word, and the sequences of up to ``order`` words seen ``min_count`` times.

    A sequence is only counted if the one it extends was kept, so each level
    stays in proportion to the last.  The probability of sequences that are
    not kept goes to the shorter context.  NULL and empty texts are one end
    token each.
    """
    source = texts.select(F.col(text_col).cast("binary").alias("text"))
    words = stored(source.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = words.mapInArrow(_pack_words(_word_cuts(words, part_entries)), RUNS)
    vocabulary, cuts = _build(runs, 1, part_entries, lambda keys, n: (int(keys[0]), (EliasFano.of(keys), narrow(n))))
    model = Model(totals[0], totals[1], vocabulary, [])
    for level in range(order - 1 if totals[0] else 0):
        runs = source.mapInArrow(_count_sequences(model, cuts), RUNS)

        def build(keys: np.ndarray, n: np.ndarray, level: int = level, model: Model = model) -> tuple[int, Part]:
            context, word = keys >> 32, keys & 0xFFFFFFFF
            first, size = int(context[0]), int(context[-1] - context[0]) + 1
            pointers = np.searchsorted(context, np.arange(first, first + size + 1))
            # Words count on from the last one of the context before, which makes the whole level ascend.
            last = np.where(np.diff(pointers) > 0, word[np.maximum(pointers[1:] - 1, 0)], 0)
            base = np.concatenate(([0], np.cumsum(last)[:-1]))
            share = quantised((n - DISCOUNT) / model.counts(level, context))
            left = 1 - np.bincount(context - first, restored(share), size)
            backoffs = np.where(np.diff(pointers) > 0, np.maximum(quantised(left), 1), 0).astype(np.uint16)
            return first, Part(first, EliasFano.of(pointers), EliasFano.of(base[context - first] + word), share, backoffs, narrow(n if level < order - 2 else n[:0]))

        entries, cuts = _build(runs, min_count, part_entries, build)
        model.levels.append(entries)
    return model


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are base-10 logarithms of a text's probability, ``base_score`` by
    single words with one added to each count.  A NULL or empty text is one
    end token.  Repeated rows are all scored; other columns are ignored.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id = int(model.word_ids([END])[0])
        for batch in stream:
            for first, tokens in _groups(batch):
                ids, which, starts = model.word_ids(tokens.words), tokens.which, tokens.starts
                counts = model.counts(0, ids)
                single = (counts + 1) / (model.tokens + model.types + 1)
                full = np.log10(model.probabilities(single[which], ids[which], starts, end_id)[0])
                each = (np.ones(which.size, np.int64), (counts > 0).astype(np.int64)[which], np.log10(single)[which], full)
                sums = [np.add.reduceat(values, starts) for values in each]
                yield pa.record_batch([batch.column("id").slice(first, starts.size), *map(pa.array, sums)], names=["id", *names])

    names = ["n_tokens", "n_known", "base_score", "score"]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
