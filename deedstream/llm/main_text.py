"""The main text of web pages, found with a style tree for each site.

Pages of one host share a template. Their element trees are merged into one: a node stands
for all elements with the same tags and classes from the page's root down. A node's
importance is measured by entropy, after Yi, Liu and Li (2003): boilerplate shows the same
text in the same presentation on every page, while articles differ. Branches of low
importance are removed from each page, beside those whose markup already says that they are
menus, adverts, forms and the like.

Only digests of texts and presentations are counted, map-side first, so a host with a third
of all pages is spread over all tasks. Copies of one page count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.llm.storage import materialize

# Elements without an end tag; elements whose content is never shown as text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that are part of a line; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
# What a start tag ends, if it is open without an end tag, and where the search for it stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Tags, and words in an element's class, id or role, that name what isn't the main text.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "paywall", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
MAIN_NAMES = {"article", "body", "container", "content", "entry", "layout", "main", "page", "post", "story", "text", "wrapper"}

# A page's blocks with the node that holds each, and each node's presentation: its children.
PAGE_SCHEMA = "blocks array<struct<node: string, text: string>>, styles array<struct<node: string, style: string>>"
GAMMA = 0.9
# Entropy says little about fewer pages; nodes below this importance are boilerplate.
FEWEST_PAGES, LEAST_IMPORTANCE = 5, 0.2


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with its place in the element tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool]] = []
        self.children: dict[str, list[str]] = {}
        self._open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, node, left out, inside the article
        self._words: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in INLINE:
                self._words.append(" " if tag == "br" else "")
            else:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._end_open({"p"}, {"table", "article", "section", "div", "li", "td", "blockquote"})
            if tag in ENDS:
                self._end_open(*ENDS[tag])
        _, node, out, main = self._open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        names = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))
        main = main or tag in ("article", "main")
        aside = tag in ASIDE_TAGS or (tag == "header" and not main)
        aside = aside or (tag not in ("html", "body") and bool(names & ASIDE_NAMES) and not names & MAIN_NAMES)
        if tag not in INLINE:
            label = f"{tag}.{'.'.join(sorted(names))}"
            self.children.setdefault(node, []).append(label)
            node = f"{node}/{label}"
            self.children.setdefault(node, [])
        self._open.append((tag, node, out or aside or tag in HIDDEN, main))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._end_open({tag}, set())

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._words.append(data)

    def close(self):
        super().close()
        self._end_block()

    def _end_open(self, tags: set[str], bounds: set[str]) -> None:
        """End the innermost open element of these tags, and all inside it."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in bounds:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._words).split()):
            self.blocks.append((self._open[-1][1], text, self._open[-1][3]))
        self._words = []


def read_page(html: str | None) -> tuple[list[dict], list[dict]]:
    """``PAGE_SCHEMA`` of one page. Where a page marks its article, only that counts."""
    page = PageReader()
    page.feed(html or "")
    page.close()
    marked = any(main for *_, main in page.blocks)
    blocks = [{"node": node, "text": text} for node, text, main in page.blocks if main or not marked]
    held = {b["node"] for b in blocks}
    return blocks, [{"node": n, "style": " ".join(dict.fromkeys(page.children[n]))} for n in held if n in page.children]


def read_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host`` and ``PAGE_SCHEMA`` of every page; a null page has no blocks."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(html) for html in batch.pop("html")]
            yield batch.assign(blocks=[b for b, _ in found], styles=[s for _, s in found])

    host = F.lower(F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), host.alias("host"), pages["html"].alias("html"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    return rows.mapInPandas(read, f"{kinds}, {PAGE_SCHEMA}")


def node_importance(pages: DataFrame) -> DataFrame:
    """``host, node, pages, importance`` for the nodes of every host's style tree.

    A text found on k of a node's m pages has the entropy log k / log m. A node's content
    counts as much as its texts lack that on average. With more presentations, their own
    entropy counts for more.
    """
    texts = F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), F.lit(True).alias("is_text"), F.xxhash64(b["text"]).alias("value")))
    styles = F.transform("styles", lambda s: F.struct(s["node"].alias("node"), F.lit(False).alias("is_text"), F.xxhash64(s["style"]).alias("value")))
    once = pages.select("host", F.array_distinct(F.concat(texts, styles)).alias("features")).distinct()
    spread = once.select("host", F.inline("features")).groupBy("host", "node", "is_text", "value").agg(F.count("*").alias("k"))
    k, is_text = F.col("k"), F.col("is_text")

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0))

    nodes = spread.groupBy("host", "node").agg(
        total(~is_text, k).alias("pages"), F.count_if(~is_text).alias("styles"), total(~is_text, k * F.log(k)).alias("style_logs"),
        total(is_text, k).alias("texts"), total(is_text, k * F.log(k)).alias("text_logs"),
    ).where(F.col("pages") > 1)
    most = F.log("pages")
    content = 1 - F.col("text_logs") / F.col("texts") / most
    presentation = 1 - F.col("style_logs") / F.col("pages") / most
    weight = F.pow(F.lit(GAMMA), F.col("styles"))
    return nodes.select("host", "node", "pages", F.when(F.col("styles") == 1, content).otherwise((1 - weight) * presentation + weight * content).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: every page's main text, its blocks joined by line breaks.

    Null and empty pages have an empty text; repeated pages are all returned. Branches of low
    importance go only where they hold less than half of a page's text, so sites whose pages
    are all alike keep their article.
    """
    read = materialize(read_pages(pages), "pages")
    low = node_importance(read).where((F.col("pages") >= FEWEST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    # Written first, its size is known: Spark sends a small table to the pages, not the pages to it.
    low = materialize(low.groupBy("host").agg(F.collect_list("node").alias("low")), "boilerplate")

    def size(blocks):
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.char_length(b["text"]))

    kept = F.filter("blocks", lambda b: ~F.exists("low", lambda n: F.concat(b["node"], F.lit("/")).startswith(F.concat(n, F.lit("/")))))
    blocks = F.when(F.col("low").isNotNull() & (2 * size(kept) > size("blocks")), kept).otherwise(F.col("blocks"))
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    return read.join(low, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
