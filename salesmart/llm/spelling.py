"""Spelling variants: frequent words one edit apart, found by walking a trie level by level.

The trie is a distributed edge table: a node is a prefix of words, an edge the
letter that leads on from it and the one after.  States ``(word, position,
node, edits)`` are joined with the edges of one level at a time.  A state
names the edge it looks for, so the join returns only states that live on; one
that reaches the end of its word and of another has found a neighbour.

Two words one edit apart agree before or after the middle of either.  Each
word therefore enters the trie of all words at its first half, already
matched, and the trie of the words read backwards at its second half.  The
crowded levels near the root are never searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import LOWER, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Words longer than this are compared by their halves instead, so that the trie has a bounded number of levels.
DEEPEST = 64


def _count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return batch

    for batch in stream:
        for text in batch.column("text"):
            counts.update(RUN.findall((text.as_py() or b"").translate(LOWER).decode()))
            if len(counts) > 200_000:
                yield flush()
    yield flush()


def word_counts(docs: DataFrame, *, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` for runs of Latin letters, A to Z in lower case, of enough letters and occurrences."""
    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(_count, "word string, n long")
    return counted.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter(at: Column) -> Column:
    """The letter of ``word`` at a position from 0 on; empty after the last."""
    return F.substring(F.col("word"), at + 1, F.lit(1))


def _trie(words: DataFrame) -> DataFrame:
    """Edges ``(depth, backward, node, letter, second)``: a letter that leads on from a node, and the one after it.

    An empty second letter says that a word ends there.
    """
    depths = F.sequence(F.greatest(F.lit(0), F.least(F.floor((F.col("size") - 1) / 2), F.col("size") - 3)).cast("int"), F.col("size"))
    depth = F.col("depth")
    edges = words.select("backward", "word", F.explode(depths).alias("depth"))
    node = F.substring(F.col("word"), F.lit(1), depth)
    return edges.select("depth", "backward", node.alias("node"), _letter(depth).alias("letter"), _letter(depth + 1).alias("second")).distinct()


def _expected(letter: Column, second: Column, step: int, edits: int, differs: bool = False) -> Column:
    """The edge a state looks for, by its letter (or any other letter) and the second one, and how far it then moves."""
    return F.struct(
        letter.alias("expected"), F.lit(differs).alias("differs"), second.alias("second"), F.lit(step).alias("step"), F.lit(edits).alias("then")
    )


def _trie_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` for words of up to ``DEEPEST`` letters."""
    size = F.length("word")
    both = words.select("word", F.lit(False).alias("backward")).union(words.select(F.reverse("word"), F.lit(True)))
    both = stored(both.where(size <= DEEPEST).select("*", size.alias("size")))
    edges = stored(_trie(both))
    half = F.floor(F.col("size") / 2)
    # Even a word of one letter less has an edge ahead of where this one enters.
    enters = F.greatest(F.lit(0), F.least(F.when(F.col("backward"), F.col("size") - half).otherwise(half), F.col("size") - 2))

    at, is_inside = F.col("position"), F.col("position") < F.col("size")
    here, after, third = (_letter(at + k) for k in range(3))
    replaced, left_out = _expected(here, after, 1, 1, differs=True), _expected(after, third, 2, 1)
    put_in = _expected(here, here, 0, 1, differs=True)
    looks_for = F.when(F.col("edits") == 1, F.array(_expected(here, after, 1, 1))).when(
        is_inside, F.array(replaced, left_out, put_in)
    ).otherwise(F.array(put_in))

    first, last = both.agg(F.min(enters), F.max("size")).first()
    edited, found = None, []
    for depth in range(int(first or 0), (last or 0) + 1):
        states = both.where((enters <= depth) & (F.col("size") >= depth)).select(
            "backward", "word", "size", F.lit(depth).alias("position"), F.substring("word", 1, depth).alias("node"), F.lit(0).alias("edits")
        )
        if edited is not None:
            states = states.union(edited.where("second != ''").drop("second"))
        wanted = states.select("backward", "word", "size", "position", "node", F.inline(looks_for))
        level = edges.where(F.col("depth") == depth).drop("depth")
        reached = wanted.join(level, ["backward", "node", "second"]).where((F.col("letter") == F.col("expected")) != F.col("differs"))
        edited = stored(
            reached.select(
                "backward", "word", "size", (at + F.col("step")).alias("position"), F.concat("node", "letter").alias("node"), F.col("then").alias("edits"), "second"
            )
        )
        found.append(edited.where("second = ''").select("backward", "word", "node"))
    pairs = reduce(DataFrame.union, found) if found else both.select("backward", "word", F.col("word").alias("node"))
    forward = [F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("word", "word"), ("node", "near"))]
    return pairs.select(*forward)


def _long_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` where either has over ``DEEPEST`` letters: they share the first or the last half of ``word``."""
    size = F.length("word")
    long = words.where(size >= DEEPEST)

    def halves(of: Column) -> Column:
        half = F.floor(of / 2).cast("int")
        ends = (F.substring(F.col("word"), F.lit(1), half), F.substring(F.col("word"), size - of + half + 1, of - half))
        return F.array(*(F.struct(of.alias("size"), F.lit(k).alias("end"), F.xxhash64(text).alias("half")) for k, text in enumerate(ends)))

    asked = long.select("word", F.inline(halves(size)))
    offered = long.select(F.col("word").alias("near"), F.inline(F.concat(*(halves(size + k) for k in (-1, 0, 1)))))
    return asked.join(offered, ["size", "end", "half"]).where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` for all distinct words that differ by one letter put in, left out or replaced.

    ``words`` has one column ``word`` without NULLs and repeats.  Every pair is
    returned in both directions.
    """
    return _trie_pairs(words).union(_long_pairs(words)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends.  ``forms`` is ``(word, form)``, free of circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    *,
    text_col: str = "text",
    min_length: int = 6,
    min_count: int = 5,
    times: int = 5,
) -> DataFrame:
    """Each frequent word with the more usual word that it seems to be a variant of.

    Columns: ``word``; ``form``, its most frequent neighbour if that occurs at
    least ``times`` as often (ties: the first in code-point order), else NULL;
    ``root``, the end of the chain of forms, or the word itself; ``n``;
    ``n_near``, the number of neighbours; ``form_n``.  NULL and empty texts
    have no words; repeated rows count each time; other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    words = stored(word_counts(docs, text_col=text_col, min_length=min_length, min_count=min_count))
    near = near_pairs(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(judged.where(F.col("form").isNotNull()).select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
