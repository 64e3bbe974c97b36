"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm import spelling


def is_near(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_near_pairs_equal_pairwise_comparison(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("aeé") for _ in range(rng.randint(1, 8))) for _ in range(300)}
    long = "".join(rng.choice("abc") for _ in range(90))
    words |= {long, long[:-1], long[1:], long[:35] + "z" + long[36:], long[:60] + "z" + long[60:]} | {"x" * n for n in (63, 64, 65, 66, 68)}
    found = spelling.near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(pair) for pair in found} == {(a, b) for a in words for b in words if is_near(a, b)}


def test_variants_equal_a_plain_count(spark):
    rng = random.Random(2)
    base = ["Straßen", "garden", "Élégance", "planets", "gardens"]
    weights = {w: 5 * 6**k for k, w in enumerate(base)} | {"gardn": 9, "gardenz": 6, "planetz": 7, "planet": 7, "rarely": 4, "garddens": 5, "garddenz": 5, "gardenss": 40, "gardensss": 6}
    drawn = [w for w, n in weights.items() for _ in range(n)]
    rng.shuffle(drawn)
    texts = ["; ".join(drawn[i : i + 50]) for i in range(0, len(drawn), 50)] + [None, "", " 12 -- "]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}

    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in drawn)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[v] for v in form.values() if v), "some form has a form of its own"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
