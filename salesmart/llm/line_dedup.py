"""Line dedup: remove passages that repeat across a corpus.

From every line a chunk runs on until it has enough words to be a passage, and
from every line another one runs back.  Where a chunk begins and ends thus
depends on its own lines only, so a passage is cut alike wherever it stands,
and its chunks cover it to the line.  A rolling hash over the line hashes
names each chunk; chunks that several documents hold are compared byte by
byte.  The first document keeps them and the others lose them.  Everything
runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import fresh_name, stored
from salesmart.operators.joins import sized_join


def _reach(step: str, most: int, min_words: int) -> str:
    """SQL for how many lines from line ``k`` on have over ``min_words`` words; NULL if ``most`` lines or all do not.

    ``step`` is ``+`` or ``-``, the way to go.  Lines are read one by one,
    since a slice would copy the whole text's lines each time.
    """
    return f"""
        aggregate(sequence(0, {most - 1}), named_struct('n', 0, 'words', 0),
            (s, i) -> if(s.words > {min_words}, s, named_struct('n', s.n + 1, 'words', s.words + get(n_words, k {step} i))),
            s -> if(s.words > {min_words}, s.n, null))
    """


def line_chunks(texts: DataFrame, min_words: int, *, with_body: bool = False) -> DataFrame:
    """One row per chunk: ``id``, ``text_key``, ``first`` and ``last`` line (from 0), ``digest``.

    Lines without a word are passed over.
    """
    lined = (
        texts.withColumn("split", F.split("text", "\n", -1))
        .withColumn("at", F.expr(r"filter(sequence(0, size(split) - 1), i -> split[i] rlike '[^ \\t-\\r]')"))
        .withColumn("lines", F.transform("at", lambda i: F.col("split")[i]))
        .withColumns(
            {
                "hashes": F.transform("lines", lambda line: F.xxhash64(line)),
                "n_words": F.expr(r"transform(lines, l -> size(array_remove(split(l, '[ \\t-\\r]+'), '')))"),
            }
        )
    )
    # Every line has a word, so a chunk has at most min_words + 1 lines; most need only a few.
    onward, back = (f"coalesce({_reach(step, 8, min_words)}, {_reach(step, max(8, min_words + 1), min_words)})" for step in "+-")
    # One number for each range, by its first line and its length, makes them distinct in linear time.
    width = min_words + 2
    ranges = F.expr(f"""
        transform(array_compact(array_distinct(concat(
            transform(n_words, (w, k) -> bigint(k) * {width} + {onward} - 1),
            transform(n_words, (w, k) -> bigint(k + 1 - {back}) * {width} + {back} - 1)))),
            r -> named_struct('a', int(r div {width}), 'b', int(r div {width} + r % {width})))
    """)
    body = ", 'body', array_join(transform(sequence(r.a, r.b), i -> lines[i]), '\\n')" if with_body else ""
    chunks = F.expr(f"""
        transform(ranges, r -> named_struct(
            'first', at[r.a], 'last', at[r.b], 'digest', xxhash64(transform(sequence(r.a, r.b), i -> hashes[i])){body}))
    """)
    # The outer form keeps Spark from testing the array's size in a filter that would build it anew.
    rows = lined.withColumn("ranges", ranges).select("id", "text_key", F.explode_outer(chunks).alias("c"))
    return rows.where("c is not null").select("id", "text_key", "c.*")


def repeated_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """``(id, text_key, repeats)``: the line ranges of each text that an earlier document holds too."""
    chunks = stored(line_chunks(texts, min_words).select("digest", F.struct("id", "text_key").alias("doc"), "first", "last"))
    shared = chunks.groupBy("digest").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
    shared = stored(shared.where("earliest != latest").select("digest", "earliest"))
    bodies = sized_join(
        line_chunks(texts, min_words, with_body=True).select("id", "first", "digest", "body"),
        shared.select("digest"),
        ["digest"],
        "inner",
        skew_column="digest",
        skew_probe=chunks,
        spread_by=["id", "first"],
    )
    compared = bodies.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
    equal = stored(compared.where("low = high").select("digest").join(shared, "digest"))
    later = sized_join(chunks, equal, ["digest"], "inner", skew_column="digest").where("doc != earliest")
    ranges = F.collect_set(F.struct("first", "last")).alias("repeats")
    return stored(later.groupBy("doc.id", "doc.text_key").agg(ranges))


def _without_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` without the lines in ``repeats``; ``n_cut`` counts the passages cut out."""
    covered = F.expr("array_sort(array_distinct(flatten(transform(repeats, r -> sequence(r.first, r.last)))))")
    runs = F.expr("""
        zip_with(
            filter(covered, (x, i) -> coalesce(get(covered, i - 1) < x - 1, true)),
            filter(covered, (x, i) -> coalesce(get(covered, i + 1) > x + 1, true)),
            (a, b) -> named_struct('first', a, 'last', b))
    """)
    # What stays lies before, between and after the runs.
    kept = F.expr(r"""
        array_join(flatten(transform(sequence(0, size(runs)), k -> slice(lines,
            coalesce(get(runs, k - 1).last, -1) + 2,
            coalesce(get(runs, k).first, size(lines)) - coalesce(get(runs, k - 1).last, -1) - 1))), '\n')
    """)
    lined = texts.withColumns({"lines": F.split("text", "\n", -1), "covered": covered}).withColumn("runs", runs)
    return lined.withColumn("text", kept).withColumn("n_cut", F.size("runs").cast("long"))


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = "n_chars",
    removed_col: str | None = None,
    min_words: int = 50,
) -> DataFrame:
    """``docs`` without the passages of over ``min_words`` words that an earlier document holds.

    The document with the smallest id keeps a passage, so every line that is
    removed still stands somewhere.  All rows and columns are kept; a text that
    repeats others entirely becomes empty.  ``length_col``, if the table has
    it, is set to the new number of characters of changed texts, and
    ``removed_col`` names an output column for the number of passages removed.

    NULL texts stay NULL.  Rows with the same id and the same text count as
    one document and are treated alike.  Left alone are shorter repeats, such
    as licence lines, repeats inside one document, and different passages that
    happen to share a hash.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    repeats = repeated_chunks(texts.where(F.col("text").isNotNull()), min_words)
    row = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(text_col).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    joined = sized_join(row, repeats, ["id", "text_key"], null_safe=True)
    changed = _without_repeats(joined.where("repeats is not null"))
    both = joined.where("repeats is null").select("row", "text", F.lit(0).cast("long").alias("n_cut")).union(
        changed.select("row", "text", "n_cut")
    )
    values = {text_col: F.col("text")}
    if length_col in docs.columns:
        values[length_col] = F.when(F.col("n_cut") == 0, F.col(f"row.`{length_col}`")).otherwise(F.length("text"))
    columns = [values.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    if removed_col:
        columns.append(F.col("n_cut").alias(fresh_name(docs, removed_col)))
    return both.select(*columns)
