"""Text operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from salesmart.llm import bpe, decontaminate, html_text, knn_quality, line_dedup, ngram_lm, quality_rules, queries, sharding, simhash
from salesmart.llm.elias_fano import EliasFano
from salesmart.llm.token_counts import with_token_counts
from salesmart.sources.storage import TableStore

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the of and Zoë naïve river stone 12 cloud, walks. under über again never always green".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, id string, _start int"


def prose(seed: int, words: int, per_line: int = 8) -> str:
    rng = random.Random(seed)
    chosen = [rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(words)]
    return "\n".join(" ".join(chosen[i : i + per_line]) for i in range(0, words, per_line))


TEXTS = [prose(1, 120), prose(1, 120), prose(1, 120) + " more", prose(2, 90), "", None, " \n\t ", "one two", prose(3, 9000), "x" * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, NULL and long texts, one repeated row, and columns named like internal ones."""
    rows = [(k, t, "en" if k % 3 else None, None, len(t or ""), "b", "i", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_bytes", [1_000_000, 50])
def test_contamination_equals_window_search(spark, docs, nothing, block_bytes):
    items = [(7, " ".join(prose(1, 120).split()[20:33])), (10, "ONE, two"), (10, "two"), (None, "cloud"), (8, None), (9, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        found = word.findall(lower(text))
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(item)
    result = decontaminate.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(result) == len(TEXTS) + 1
    for row in result:
        text = TEXTS[row.doc_id] or ""
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(map(str, found - {None})))
        assert sum(len(word.findall(lower(text[s.start : s.end]))) for s in row.spans) == len(hit)
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in result if not r.n_hit}
    assert decontaminate.find_contamination(nothing, benchmark).count() == 0


def test_fingerprints_and_groups_equal_brute_force(docs, nothing):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3) if words else 0)]
        hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == sorted(
        (k, f"{prints[k]:016x}", group[k]) for k in [*range(len(TEXTS)), 3]
    )
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(nothing).count() == 0


def test_every_group_keeps_one_document_with_or_without_an_id(spark):
    rows = [(None, prose(1, 120)), (None, prose(1, 120)), (None, prose(2, 90)), (4, prose(3, 90)), (4, prose(4, 90)), (None, prose(4, 90))]
    rows += [(5, prose(5, 90)), (5, prose(5, 90)), (None, None), (None, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = Counter((r.doc_id, r.text or "") for r in kept)
    assert texts == Counter([(None, prose(1, 120)), (None, prose(2, 90)), (4, prose(3, 90)), (4, prose(4, 90)), (5, prose(5, 90)), (None, "")])


@pytest.mark.parametrize("split_rows", [20_000, 40])
def test_links_connect_dense_groups_however_buckets_are_split(spark, split_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 3)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for _ in range(300)]
    prints = sorted({int(centres[k % 3]) ^ f for k, f in enumerate(flips)} | set(map(int, rng.integers(0, 2**63, 200))))
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, split_rows).collect()
    assert len(links) <= 20 * len(prints) * (1 if split_rows > 40 else 20)

    def groups(pairs):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in prints}

    near = [(p, q) for k, p in enumerate(prints) for q in prints[k + 1 :] if (p ^ q).bit_count() <= 4]
    assert groups(map(tuple, links)) == groups(near)


def without_repeats(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Texts without runs of lines of over 50 words that also stand in a text of a smaller id, blank lines aside."""
    worded = {k: [(i, line) for i, line in enumerate((t or "").split("\n")) if line.split()] for k, t in texts.items()}
    result = {}
    for k, text in texts.items():
        gone = set()
        for other in (worded[j] for j in texts if j < k):
            for a in range(len(worded[k])):
                for b in range(len(other)):
                    n = 0
                    while a + n < len(worded[k]) and b + n < len(other) and worded[k][a + n][1] == other[b + n][1]:
                        n += 1
                    if sum(len(line.split()) for _, line in worded[k][a : a + n]) > 50:
                        gone |= set(range(worded[k][a][0], worded[k][a + n - 1][0] + 1))
        result[k] = text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return result


def test_repeated_passages_are_removed_once_and_nothing_else(spark, nothing):
    passage, short, line = prose(50, 160), prose(51, 48), prose(52, 60, 60)
    around = [passage, passage, passage.replace("\n", "\n\n"), short, short, line, line, passage + "\n" + short, f"{short}\n{short}"]
    texts = [f"{prose(k, 40)}\n{part}\n{prose(90 + k, 40)}" for k, part in enumerate(around)]
    texts += [texts[0], prose(7, 200), None, "", "\n\n\n\n", "\n\n\n\n", f"{line}\n{line}"]
    rows = [(k, t, len(t or ""), 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1], rows[10]], "doc_id long, text string, n_chars int, k int")
    result = line_dedup.remove_repeated_lines(docs, removed_col="k").collect()
    expected = without_repeats(dict(enumerate(texts)))
    assert sorted((r.doc_id, r.text or "", r.n_chars) for r in result) == sorted(
        (k, expected[k] or "", len(expected[k] or "")) for k in [*expected, 1, 10]
    )
    assert {r.doc_id for r in result if r._k} == {k for k, t in enumerate(texts) if expected[k] != t} == {1, 2, 6, 7, 9, 15}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_shards_hold_every_record_once_and_grow_without_other_moves(spark, docs, nothing, scratch):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 20).alias("text"), F.lit(1).alias("shard"))
    written = sharding.write_shards(many, TableStore(spark, scratch), shards=5, bucket_bytes=10_000)
    rows = written.select("doc_id", "_shard", "slot", sharding.shard_of(F.col("doc_id"), 6, 1).alias("grown")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    for shard in range(5):
        slots = {r.slot: r.doc_id for r in rows if r._shard == shard}
        assert sorted(slots) == list(range(len(slots))) and 500 < len(slots) < 700
        assert [slots[k] for k in range(len(slots))] != sorted(slots.values())
    assert all(r.grown in (r._shard, 5) for r in rows) and 400 < sum(r.grown == 5 for r in rows) < 600
    assert sharding.write_shards(docs, TableStore(spark, f"{scratch}/d")).count() == len(TEXTS) + 1
    assert sharding.write_shards(nothing, TableStore(spark, f"{scratch}/n")).count() == 0


def test_article_text_without_template(spark):
    page = "<html><title>t</title><body><div class='site'>Our <b>site</b> text</div><p>Story {0} &amp; more<br>here<p>End {0}.<footer>f</footer></body>"
    marked = "<nav>menu</nav><article><h1>Head&nbsp;line</h1><p>A <i>b</i>c</p><div class='comments'><p>me</p></div><script>'</p>'</script></article><p>out"
    rows = [(k, "https://a.example/x", page.format(k)) for k in range(6)] + [(6, None, marked), (7, "u", None), (8, "u", ""), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r.page_id, r.text) for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert found == [(k, f"Story {k} & more here\nEnd {k}.") for k in range(6)] + [(6, "Head line\nA bc"), (7, ""), (8, ""), (8, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_names_of_wrappers_and_headings_keep_the_article():
    article = "<article><p>Body<section id='related-work'>Related work</section><div class='note share'>Share</div><h2 id=social-history>Past</h2></article>"
    for wrapper in ("content has-sidebar", "sidebar-layout", "nav"):
        page = f"<body><div class='{wrapper}'><div>Beside</div>{article}</div><div id='ad-top'>Advert</div>"
        assert html_text.main_text(page) == "Body\nRelated work\nPast"
    assert html_text.main_text("<div class='with-ads'><p>Text</p></div><div class='site-menu'>Menu</div>") == "Text"
    assert html_text.main_text("<p>Text<aside><article>Other</article></aside>") == "Text"


def test_copies_and_few_of_many_pages_make_no_template(spark):
    copy = "<body><div>Story</div><ul><li>one<li>two</ul></body>"
    shared = "<article><p>Page {}</p><table><tr><td>shared</table></article>"
    rows = [(k, f"https://copies.example/?v={k}", copy) for k in range(6)]
    rows += [(k, "https://large.example/x", shared.format(k) if k < 16 else f"<p>Page {k}") for k in range(10, 110)]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [texts[k] for k in range(6)] == ["Story\none\ntwo"] * 6
    assert [texts[k] for k in range(10, 17)] == [f"Page {k}\nshared" for k in range(10, 16)] + ["Page 16"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p title=it's>Don't stop</p><p>More</p>", "Don't stop\nMore"),
        ("<p title='a > b'>One</p><p title=\"c > d\">two</p>", "One\ntwo"),
        ("<article><svg/>After<p>it</p></article>", "After\nit"),
        ("<div class='share-price-story'><p>Story</p></div>", "Story"),
        ("<article><section id='related-work'>Work</section></article>", "Work"),
        ("<p>one <del>two</del> <button>press</button><x-y>three</x-y></p>", "one two three"),
        *((f"<main><p>Story</p><div {mark}>other</div></main>", "Story") for mark in (
            "id='comments'", "id=sidebar", "id='disqus_thread'", "class='ad-banner'", "class='wide post-comments'", "data-x='1' role=banner",
        )),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_texts_agree_with_the_standard_parser():
    """Pages without template parts, put together at random."""
    rng = random.Random(4)

    class Blocks(HTMLParser):
        lines = [""]

        def handle_starttag(self, tag, attrs):
            self.lines += [""] * (tag in html_text.BLOCK)

        handle_endtag = lambda self, tag: self.handle_starttag(tag, [])

        def handle_data(self, data):
            self.lines[-1] += data

    def part(depth: int) -> str:
        tag = rng.choice(["div", "section", "blockquote", "b", "del", "x-y", "ul"] if depth else ["p", "h2", "i", "li"])
        inside = "".join(part(depth - 1) for _ in range(rng.randint(1, 3))) if depth else rng.choice(["a &amp; b", "it's", " \n two  words ", "5 &lt; 6 &eacute;"])
        return f"<{tag}{rng.choice(['', ' title=it\'s', ' data-a=\"x > y\"', ' hidden'])}>{inside}</{tag}>"

    for _ in range(200):
        page, parser = part(3), Blocks()
        parser.lines = [""]
        parser.feed(page)
        parser.close()
        assert html_text.main_text(page) == "\n".join(" ".join(line.split()) for line in parser.lines if line.strip())


def test_a_text_of_very_many_lines(spark):
    passage = prose(5, 200)
    text = "\n".join(f"line {k} has its own words" for k in range(100_000)) + "\n" + passage
    docs = spark.createDataFrame([(1, passage), (2, text)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept == {1: passage, 2: text.removesuffix("\n" + passage)}


def test_encoding_equals_the_tokenizers_library(docs, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = bpe.with_decoded(bpe.encode(docs, TOKENIZER, leaf_chars=500, decoded_col="at_once"), TOKENIZER).collect()
    assert all(r["at_once"] == r["text"] for r in encoded)
    counts = {r.doc_id: r.n_tokens for r in with_token_counts(docs, TOKENIZER, batch_chars=700).collect()}
    assert len(encoded) == len(TEXTS) + 1
    for row in encoded:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.text == (TEXTS[row.doc_id] or "") and counts[row.doc_id] == row.n_tokens == len(ids)
    assert bpe.encode(nothing, TOKENIZER).count() == 0


def test_joined_parts_equal_the_whole_text_for_awkward_strings():
    tokenizer, rng = Tokenizer.from_file(TOKENIZER), random.Random(3)
    pieces = ["a", "the", "'s", "'", "'ll", "!!", " ", "  ", "\n\n", "é", "日本", "😀", "123", "<|endoftext|>", "<|", "|>", "\x1c", "ing"]
    for _ in range(1500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 25)))
        ends = bpe.split_points(text, rng.randint(1, 8), ["<|endoftext|>"])
        parts = [np.frombuffer(b"".join(bpe.encoder(TOKENIZER).words([text[a:b]])[0]), "<u4") for a, b in zip([0, *ends], ends)]
        assert bpe.join_tree(parts, TOKENIZER).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_elias_fano_returns_and_finds_all_values():
    rng = np.random.default_rng(2)
    for size, top in ((1, 3), (500, 2**62), (2000, 2000), (300, 10**6)):
        values = np.sort(rng.integers(0, top, size)).astype(np.uint64)
        coded, asked = EliasFano.of(values), np.concatenate((values, rng.integers(0, top, 300).astype(np.uint64)))
        assert (coded[np.arange(size)] == values).all()
        found = coded.find(asked, np.zeros(asked.size, np.int64), np.full(asked.size, size))
        assert ((found >= 0) == np.isin(asked, values)).all() and (values[found[found >= 0]] == asked[found >= 0]).all()


def test_elias_fano_reads_neighbours_together():
    rng = np.random.default_rng(3)
    for size, top in ((2, 3), (500, 2**62), (2000, 2000), (300, 10**6)):
        values = np.sort(rng.integers(0, top, size)).astype(np.uint64)
        first, second = EliasFano.of(values).following(np.arange(size - 1))
        assert (first == values[:-1]).all() and (second == values[1:]).all()


def test_language_model_numbers_each_different_word_once():
    # Made up for this test: odd white space, bytes that are no valid text, and characters that only Unicode calls space.
    texts = [None, b"", b" ", b"  A\x0bb\x0ca\tB\r\n ", b"\xff\xfeA \xc3\x84B \x1c x\x85\xc2\xa0y\x00z", b"a a"]
    tokens = ngram_lm.Tokens.of(pa.array(texts, pa.binary()))
    expected = [[re.sub("[A-Z]", lambda m: m[0].lower(), w).encode("latin-1") for w in re.split("[ \t-\r]+", (t or b"").decode("latin-1")) if w] for t in texts]
    assert len(set(tokens.words)) == len(tokens.words)
    assert [[tokens.words[k] for k in text] for text in np.split(tokens.which, tokens.starts[1:])] == [[*words, ngram_lm.END] for words in expected]


def test_language_model_equals_the_formula_and_sums_to_one(spark, docs, nothing):
    text = "a b a b a c"
    model = ngram_lm.train(spark.createDataFrame([(text,), (text,), (None,)], "text string"), part_entries=2)
    counts = Counter({"a": 6, "b": 4, "c": 2, "\n": 3})
    assert (model.tokens, model.types) == (15, 4)
    pairs = Counter({("\n", "a"): 2, ("a", "b"): 4, ("b", "a"): 4, ("a", "c"): 2, ("c", "\n"): 2})

    def p(before, word):
        kept = {w: (n - 0.75) / counts[before] for (b, w), n in pairs.items() if b == before}
        return kept.get(word, 0) + (1 - sum(kept.values())) * (counts[word] + 1) / 20

    rows = spark.createDataFrame([(1, "A c"), (2, None), (3, "a z")], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_lm.score(rows, model).collect()}
    assert got[1].score == pytest.approx(np.log10(p("\n", "a") * p("a", "c") * p("c", "\n")), abs=2e-3)
    assert (got[2].n_tokens, got[3].n_tokens, got[3].n_known) == (1, 3, 2)
    assert got[3].base_score == pytest.approx(np.log10(7 / 20 * 1 / 20 * 4 / 20))
    assert sum(p("a", w) for w in [*counts, "unknown"]) == pytest.approx(1)
    assert ngram_lm.score(docs, ngram_lm.train(docs, order=3)).count() == len(TEXTS) + 1
    assert ngram_lm.score(docs, ngram_lm.train(nothing)).count() == len(TEXTS) + 1
    whole, parts = (ngram_lm.score(docs, ngram_lm.train(docs, part_entries=n)).orderBy("doc_id").toPandas() for n in (10**6, 40))
    assert whole.equals(parts)


def test_scores_use_two_words_of_context_and_sequences_seen_once(spark, scratch):
    texts = {2: "a b c a b d", 3: "x b d", 4: "a b c"}
    assert all(zlib.crc32(str(k).encode()) % 7 != 2 for k in texts)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for text in texts.values():
        words = ["\n", *text.split(), "\n"]
        counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(n == 1, len(words) - n + 1))
    tokens, types = sum(n for s, n in counts.items() if len(s) == 1), sum(len(s) == 1 for s in counts)

    def p(*sequence):
        if len(sequence) == 1:
            return (counts[sequence] + 1) / (tokens + types + 1)
        followers = {s: (n - 0.75) / counts[s[:-1]] for s, n in counts.items() if len(s) == len(sequence) and s[:-1] == sequence[:-1]}
        return followers.get(sequence, 0) + (1 - sum(followers.values())) * p(*sequence[1:])

    for row in queries.language_model_scores(spark, scratch).collect():
        words = ["\n", *texts[row.doc_id].split(), "\n"]
        assert row.score == pytest.approx(sum(np.log10(p(*words[max(0, i - 2) : i + 1])) for i in range(1, len(words))), abs=5e-3)


def test_neighbours_recognise_held_out_junk(spark, docs, nothing):
    texts = [(k, prose(k, 80) if k % 2 else " ".join(w + "%%$" for w in prose(k, 80).split())) for k in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    model = knn_quality.fit(rows, knn_quality.training_labels(labels))
    assert all(r.predicted == r.doc_id % 2 for r in knn_quality.score(rows, model).collect())
    for other in (model, knn_quality.fit(rows, labels.limit(0))):
        scores = [r.score for r in knn_quality.score(docs, other).collect()]
        assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert knn_quality.score(nothing, model).count() == 0


def test_rules_equal_brute_force_counts_and_reject_divergent_texts(spark, docs, nothing):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)

    odd = ["a b c a b c d", "l\nm\n \nl\nl", "#a | <b> * $% &", "s s s s s s"]
    texts = TEXTS + odd + [" ".join(w.upper() + "|#" for w in prose(5, 90).split()), "again and again " * 40]
    extra = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in quality_rules.judge(extra).collect():
        want = counts(texts[row.doc_id])
        assert tuple(row[1:6]) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept == (row.doc_id in (0, 1, 2, 3, 8))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 3, 8]
    assert quality_rules.judge(nothing).count() == 0


def test_texts_of_another_language_and_word_salad_are_rejected(spark):
    common = {"en": "the of and to in is that for it was", "sv": "och att det som en på är av för med", None: "ja ei on se että hän oli mutta kun niin"}
    rng = random.Random(8)

    def text(words: str, size: int) -> str:
        """Made up for this test: common words and others in ordinary letters, some of them capitalised."""
        rare = ("".join(rng.choices("abdeiklmnorstu", k=7)) for _ in range(size))
        chosen = [rng.choice(words.split()) if rng.random() < 0.4 else r for r in rare]
        return " ".join(w.capitalize() if rng.random() < 0.2 else w for w in chosen)

    rows = [(lang, text(words, rng.randint(150, 250)), True) for lang, words in common.items() for _ in range(40)]
    rows += [("en", text(common["sv"], 200), False), ("sv", text(common["en"], 200), False), (None, text(common["sv"], 200), False)]
    rows += [(lang, " ".join("".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(200)), False) for lang in common]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, lang string, text string, own boolean")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {k for k, row in enumerate(rows) if row[2]}
    # In a corpus with eight documents of each language instead of forty, the remaining ones are judged the same.
    fewer = docs.where("not own or doc_id % 5 = 0")
    assert {r.doc_id for r in quality_rules.keep_good(fewer).collect()} == {k for k in kept if k % 5 == 0}


def test_no_part_of_the_language_model_holds_many_more_sequences_than_asked(spark, docs):
    model = ngram_lm.train(docs, order=3, min_count=1, part_entries=500)
    for level in model.levels:
        sizes = [part.value.words.size for part in level]
        # A part ends with a whole context, so it can hold somewhat more.
        assert len(sizes) > 5 and max(sizes) < 1200
        assert [part.before for part in level] == [sum(sizes[:k]) for k in range(len(sizes))]


def test_runs_of_a_part_are_added_up_before_all_are_held():
    rng = np.random.default_rng(5)
    runs = [np.unique(rng.integers(0, 300, 200), return_counts=True) for _ in range(40)]
    packed = [ngram_lm._packed(keys, n, [], 0).to_pylist()[0] for keys, n in runs]
    added = ngram_lm._added
    held = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_lm, "_added", lambda keys, n: held.append(sum(map(len, keys))) or added(keys, n))
        keys, n = ngram_lm._summed(pa.Table.from_pylist(packed), pending=500)
    expected = Counter()
    for run in runs:
        expected.update(dict(zip(*(column.tolist() for column in run))))
    assert dict(zip(keys.tolist(), n.tolist())) == expected
    assert max(held) < 1000 < sum(keys.size for keys, _ in runs)
