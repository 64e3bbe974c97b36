"""HTML extraction: the main text of web pages, without their site's template.

Every container element of a page is hashed with all it holds.  Spark counts
on how many different pages of a host each hash occurs; subtrees that many of
them share are template parts such as menus and notices, and are removed.  Parts that
differ from page to page, adverts for example, are known by their element
name, class, id or role.  The text of the article that remains is returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.common import batches, stored
from salesmart.operators.joins import sized_join

# A quote only holds a ">" back where a value begins; anywhere else it is a character like others.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'][^\s]*))?""")

# Elements whose content is text up to their end tag, not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand on lines of their own; all others, custom ones included, are part of the text around them.
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements of other languages within a page, which may close themselves.
FOREIGN = {"math", "svg"}
MAIN = {"article", "main"}
# Elements that can be template parts; paragraphs and headings of an article may repeat as they are.
CONTAINERS = {"aside", "details", "dialog", "div", "dl", "footer", "form", "header", "nav", "ol", "section", "table", "ul"}
BOILERPLATE = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select", "svg"}
# A class, id or role marks an element as no part of the article if it has one of these words ...
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar",
}
# ... and otherwise only these: "post-comments" does, "share-price-story" or a heading's "related-work" do not.
PLACE_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global", "icons", "inner",
    "items", "left", "links", "list", "main", "media", "page", "post", "posts", "primary", "respond", "right", "secondary",
    "section", "signup", "site", "slot", "sticky", "stories", "thread", "top", "unit", "widget", "widgets", "wrapper",
}


class Element:
    """An open element: where its source starts and whether its text counts.

    ``beside``: a name outside any article drops it, up to an article within.
    """

    __slots__ = ("tag", "start", "dropped", "beside", "main")

    def __init__(self, tag: str, start: int, dropped: bool, beside: bool, main: bool):
        self.tag, self.start, self.dropped, self.beside, self.main = tag, start, dropped or beside, beside and not dropped, main


def _has_boilerplate_name(tag: str, attributes: str) -> bool:
    if "=" not in attributes or tag in ("body", "html", "h1", "h2", "h3", "h4", "h5", "h6", *MAIN):
        return False
    names = [value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")]
    words = [set(re.findall("[^\\W\\d_]+", name)) for value in names for name in value.split()]
    return any(not BOILERPLATE_WORDS.isdisjoint(w) and w <= BOILERPLATE_WORDS | PLACE_WORDS for w in words)


def walk(html: str) -> Iterator[tuple[str, Element | None, int, int]]:
    """The page in order: ``("text", innermost element, from, to)`` and ``("open" or "close", element, from, to)``."""
    stack: list[Element] = []
    at = 0
    while tag := TAG.search(html, at):
        if tag.start() > at:
            yield "text", stack[-1] if stack else None, at, tag.start()
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if any(e.tag == name for e in stack):
                while True:
                    element = stack.pop()
                    yield "close", element, tag.start(), at
                    if element.tag == name:
                        break
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in BLOCK:  # a block ends an open paragraph and the inline elements in it
            opened = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag in BLOCK), None)
            if opened is not None and stack[opened].tag == "p" or name == "li" and opened is not None and stack[opened].tag == "li":
                while len(stack) > opened:
                    yield "close", stack.pop(), tag.start(), tag.start()
        up = stack[-1] if stack else None
        in_main = bool(up and up.main)
        named = _has_boilerplate_name(name, tag[3])
        dropped = bool(up and up.dropped and not up.beside) or name in BOILERPLATE or name == "header" and not in_main or named and in_main
        beside = name not in MAIN and (bool(up and up.beside) or named and not in_main)
        element = Element(name, tag.start(), dropped, beside, in_main or name in MAIN)
        yield "open", element, tag.start(), at
        closes_itself = tag[3].endswith("/") and (name in FOREIGN or any(e.tag in FOREIGN for e in stack))
        if name not in VOID and not closes_itself:
            stack.append(element)
    if at < len(html):
        yield "text", stack[-1] if stack else None, at, len(html)
    while stack:
        yield "close", stack.pop(), len(html), len(html)


def subtree_hash(source: str) -> int:
    """Signed 64-bit hash of an element's source, white space counted as one space."""
    value = xxh64_intdigest(" ".join(source.split()))
    return value - (1 << 64) * (value >> 63)


def subtree_hashes(html: str) -> set[int]:
    """Hashes of the containers of a page, but for those around the article."""
    found, mains = set(), []
    for what, element, start, end in walk(html):
        if what == "open" and element.tag in MAIN:
            mains.append(start)
        elif what == "close" and element.tag in CONTAINERS and not (mains and element.start < mains[-1]):
            found.add(subtree_hash(html[element.start : end]))
    return found


def main_text(html: str | None, templates: set[int] = frozenset()) -> str:
    """The article's text, one line for each block; the whole body's if no article is marked."""
    html = html or ""
    removed: list[tuple[int, int]] = []
    if templates:
        removed = [(e.start, end) for what, e, _, end in walk(html)
                   if what == "close" and e.tag in CONTAINERS and subtree_hash(html[e.start : end]) in templates]
    lines: dict[bool, list[str]] = {True: [], False: []}
    parts: dict[bool, list[str]] = {True: [], False: []}

    def end_block() -> None:
        for kind in parts:
            if line := " ".join("".join(parts[kind]).split()):
                lines[kind].append(line)
            parts[kind] = []

    for what, element, start, end in walk(html):
        if what == "text":
            if not (element and element.dropped) and not any(a <= start < b for a, b in removed):
                parts[bool(element and element.main)].append(unescape(html[start:end]))
        elif element.tag in BLOCK:
            end_block()
        elif element.tag == "br":
            parts[element.main].append(" ")
    end_block()
    return "\n".join(lines[True] or lines[False])


def extract_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """One row per page: its id, url and main ``text``.

    A subtree is a template part of a host if ``min_pages`` of its different
    pages hold it, and at least ``min_share`` of them all.  Copies of a page
    count once, so a page that was fetched often is no template.
    NULL and empty pages give an empty text.  Pages without a readable url
    count as one host.  Repeated rows are all returned; other columns are
    ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    hashed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html")
    )

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [list(subtree_hashes(h or "")) for h in batch.column("html").to_pylist()]
        return pa.record_batch([batch.column("host"), batch.column("page"), pa.array(hashes, pa.list_(pa.int64()))], names=["host", "page", "trees"])

    trees = hashed.select("host", "page", "html").mapInArrow(batches(hash_batch), "host string, page long, trees array<long>")
    trees = stored(trees.select("host", "page", F.explode("trees").alias("tree")).distinct())
    totals = hashed.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    counts = trees.groupBy("host", "tree").count().where(F.col("count") >= min_pages)
    shared = sized_join(stored(counts), stored(totals), ["host"], skew_column="host")
    shared = stored(shared.where(F.col("count") >= min_share * F.col("pages")).select("host", "tree"))
    found = sized_join(trees, shared, ["host", "tree"], "inner", skew_column="tree")
    templates = stored(found.groupBy("host", "page").agg(F.collect_set("tree").alias("templates")))

    def text_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())
        texts = [main_text(html, set(trees or ())) for html, trees in rows]
        return pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    joined = sized_join(hashed, templates, ["host", "page"]).select("id", "url", "html", "templates")
    id_type = hashed.schema["id"].dataType.simpleString()
    return joined.mapInArrow(batches(text_batch), f"id {id_type}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
