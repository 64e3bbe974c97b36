"""Quality rules: reject texts whose make-up diverges from that of their language.

A text is described by two histograms: how its characters divide into classes
and how its words divide into the language's most common words and others.
Both are compared with the language's own histograms by Jensen-Shannon
distance.  Common words and histograms are taken from the corpus, so any
language can be judged.  How far words may be from their language's follows
from the text's length; under about 110 words chance leaves room for any
choice of words.  Everything runs as built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import fresh_name, stored
from salesmart.operators.joins import sized_join

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
# Character classes of the histogram; the last class is everything else.
CLASSES = ["n_upper", "n_symbols", "n_marks"]
# Characters that are neither letters nor symbols nor white space.
MARKS = r"[^\p{L}#*$%&|<>\s]+"
# Number of a language's most common words whose shares make up the word histogram.
COMMON_WORDS = 30


def common_words(docs: DataFrame, text_col: str, lang_col: str, min_words: int) -> DataFrame:
    """The words, in lower case, that most documents of each ``lang`` hold, as an array ``lang_words``.

    Documents under ``min_words`` words don't count, nor do words in fewer than
    a tenth as many documents as the first: those belong to single texts.
    Short lists are filled up with empty words.
    """
    words = F.array_remove(F.split(F.lower(text_col), GAP), "")
    texts = docs.select(F.col(lang_col).alias("lang"), words.alias("words")).where(F.size("words") >= min_words)
    counts = texts.select("lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    ranked = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("ranked"))
    listed = ranked.select("lang", F.expr("filter(ranked, w -> 10 * w.count >= ranked[0].count).word").alias("found"))
    filled = F.slice(F.concat("found", F.array_repeat(F.lit(""), COMMON_WORDS)), 1, COMMON_WORDS)
    return listed.select("lang", filled.alias("lang_words"))


def text_counts(docs: DataFrame, words: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """The counts that the rules and histograms need, one narrow row per document.

    ``words`` holds the common words of each language.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"))
    texts = sized_join(texts, words, ["lang"], null_safe=True)
    worded = texts.withColumn("words", F.array_remove(F.split("text", GAP), ""))
    hashed = worded.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # One hash for each window of three neighbouring words.
    windows = hashed.withColumn(
        "windows",
        F.expr("""
            transform(if(size(hashes) > 2, sequence(0, size(hashes) - 3), cast(array() as array<int>)),
                i -> xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]))
        """),
    )
    # Only where a window repeats: windows with their positions in hash order, so that equal ones are neighbours.
    ordered = windows.withColumn(
        "ordered",
        F.expr("""
            if(size(array_distinct(windows)) = size(windows), cast(array() as array<struct<h: bigint, i: int>>),
                sort_array(transform(windows, (h, i) -> struct(h, i))))
        """),
    )
    repeated = F.expr("""
        sort_array(transform(
            filter(ordered, (w, k) -> coalesce(w.h = get(ordered, k - 1).h, false) or coalesce(w.h = get(ordered, k + 1).h, false)),
            w -> w.i))
    """)
    lines = F.expr(r"filter(split(text, '\n', -1), l -> l rlike '[^ \\t-\\r]')")
    common = F.expr("filter(transform(words, w -> lower(w)), w -> array_contains(lang_words, w))")
    counted = ordered.withColumn("repeated", repeated).withColumn("common", common).withColumn("lines", lines)

    def removed(pattern: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")

    return counted.select(
        "id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed(f"[{SYMBOLS}]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Every repeated window covers three words, less those that the next one covers too.
        F.expr("""
            aggregate(zip_with(repeated, slice(repeated, 2, size(repeated)), (a, b) -> least(3, coalesce(b - a, 3))),
                0L, (total, n) -> total + n)
        """).alias("n_repeat_words"),
        removed(r"\p{Lu}+").alias("n_upper"),
        removed(MARKS).alias("n_marks"),
        F.expr("transform(lang_words, c -> double(size(common) - size(array_remove(common, c))))").alias("common"),
    ).withColumn("classes", F.array(*[F.col(c).cast("double") for c in CLASSES]))


def _shares(counts: str, total: str) -> Column:
    """Counts and the rest of ``total`` as shares that add up to one."""
    rest = f"greatest({total} - aggregate({counts}, 0D, (s, x) -> s + x), 0D)"
    return F.expr(f"transform(concat({counts}, array({rest})), x -> x / greatest({total}, 1D))")


def js_distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance, in [0, 1], of two histogram columns of equal length."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (a + b)), 0D)"
    terms = f"zip_with({p}, {q}, (a, b) -> ({part.format('a')} + {part.format('b')}) / 2)"
    return F.sqrt(F.greatest(F.expr(f"aggregate({terms}, 0D, (s, x) -> s + x)"), F.lit(0.0)))


def word_limit(chance: Column, divergence: float) -> Column:
    """The distance that a text's words may have from their language's.

    Even a text that draws its words as the language does is some way off by
    chance: for n words the squared distance is about a chi-squared value, with
    one degree of freedom for each common word, divided by 8 n ln 2.  The limit
    lies three standard deviations above the mean of that, plus ``divergence``
    for what a text is about.  ``chance`` is 1 / n, with the same for the
    language's own histogram added, which matters only in very small corpora.
    """
    spread = (COMMON_WORDS + 3 * math.sqrt(2 * COMMON_WORDS)) / (8 * math.log(2))
    return F.sqrt(F.lit(spread) * chance + F.lit(divergence))


def judge(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 50,
    max_repeat_pct: int = 50,
    max_class_distance: float = 0.18,
    max_word_divergence: float = 0.05,
) -> DataFrame:
    """One row per document: its id, the counts, both distances, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_pct``
    percent of them in three-word windows that repeat.  ``kept``: neither that
    nor a histogram further from its language's than allowed: for classes
    ``max_class_distance``, for words the limit of :func:`word_limit`.

    A language's histograms hold the median share of each class and the mean
    share of each word over all its documents that do not fail the simple
    counts.  Common words are too rare in short texts for a median.  A NULL language is a language of its own, and one
    without such documents diverges from nothing.  NULL and empty texts have
    no words and fail.  Repeated rows are all judged; other columns are ignored.
    """
    words = stored(common_words(docs, text_col, lang_col, min_words))
    counts = stored(text_counts(docs, words, id_col, text_col, lang_col)).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    )
    shares = counts.withColumn("class_shares", _shares("classes", "double(word_chars)")).withColumn(
        "word_shares", _shares("common", "double(n_words)")
    )
    medians = F.array(*[F.percentile_approx(F.col("class_shares")[k], 0.5, 1000) for k in range(len(CLASSES) + 1)])
    means = F.array(*[F.avg(F.col("word_shares")[k]) for k in range(COMMON_WORDS + 1)])
    lang_chance = F.avg(1 / F.col("n_words")) / F.count("*")
    references = [medians.alias("lang_class_shares"), means.alias("lang_word_shares"), lang_chance.alias("lang_chance")]
    languages = stored(shares.where(~F.col("base_failed")).groupBy("lang").agg(*references))
    compared = sized_join(shares, languages, ["lang"], null_safe=True).select(
        "*",
        F.coalesce(js_distance("class_shares", "lang_class_shares"), F.lit(0.0)).alias("class_distance"),
        F.coalesce(js_distance("word_shares", "lang_word_shares"), F.lit(0.0)).alias("word_distance"),
    )
    chance = 1 / F.greatest("n_words", F.lit(1)) + F.coalesce("lang_chance", F.lit(0.0))
    diverges = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > word_limit(chance, max_word_divergence))
    return compared.select(
        F.col("id").alias(id_col),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"),
        "base_failed",
        (~F.col("base_failed") & ~diverges).alias("kept"),
    )


def keep_good(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns unchanged.

    The verdict belongs to an id together with its text, so rows that repeat
    an id with another text are judged each by its own.
    """
    key = fresh_name(docs, "text_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    rejected = judge(keyed, id_col=key, text_col=text_col, **options).where(~F.col("kept")).select(key).distinct()
    return sized_join(keyed, stored(rejected), [key], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
