"""Main text of web pages by wrapper induction over pages of one host.

Each page becomes a small tree of its block elements, runs of like siblings
counting as one repeated node.  The trees of a host's pages are aligned by
simple tree matching and merged into one wrapper: a node with the same text on
most of the host's different pages belongs to the template, any other is a
content slot.  Copies of a page count as one page, and a template never takes
most of an article, so an article that many addresses serve stays whole.  A
page's text is then read from the content slots, leaving out navigation, notices, adverts, forms and
reader comments, which vary too but say so by their element or class name.

Wrappers are built by partial merging: every task merges the pages it reads,
then the partial wrappers of each host are merged in rounds, so a host with a
large share of all pages is never gathered in one task.
"""

from __future__ import annotations

import html
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged, table

ARTICLE = {"article", "main"}
MAX_SIBLINGS = 200  # slots a wrapper keeps under one node
MAX_DEPTH = 100  # of the page tree
STORY_SHARE = 0.25  # of a page's text, for its article elements to be the story
FAN_IN = 64  # partial wrappers of a host merged in one step
MIN_PAGES = 5  # different pages a host needs before it can have a template
TEMPLATE_SHARE = 0.5  # of a host's different pages that have a template node
SAMPLED_PAGES = 16  # different pages of a host by which shares are judged

# Elements whose content is raw text up to their end tag, and never page text.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "xmp"}
# Elements whose text is not part of the article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "noscript", "template", "object", "svg",
          "math", "canvas", "audio", "video", "select", "button", "datalist"}
# Words in a class, id or role that mark a part as not being the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
         "form", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "pagination", "popup", "promo", "promoted", "related", "replies", "respond", "search",
         "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
# A start tag in the key's set closes an open element of the key.
CLOSED_BY = {"head": BLOCKS | {"body"}, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}

WHOLE = {"html", "body", "main"}  # a class here describes the page, not a part of it
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}  # their ids repeat their words
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|with)[-_]\S+|(?:no|without|content)[-_]sidebar\S*)")  # says what lies beside the text
READER = re.compile(r"(?<!\S)comment(?!\w)")  # names an article element that is a reader's comment
RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}

# A tag ends before the next one begins, so that text full of unclosed tags is read once, not once per tag.
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|<(?![a-zA-Z/!?])|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^<>]*+>", re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Node:
    """A block element with its own text pieces and children, in page order."""

    tag: str
    label: str
    boilerplate: bool
    parts: list = field(default_factory=list)  # str or Node
    slot: "Slot | None" = None  # its place in the page's outline
    path: int = 0


def parse(page: str) -> Node:
    """The page's tree of block elements; inline elements dissolve into their block's text."""
    root = Node("", "", False)
    # Open elements by name, each with the node that takes its text: its own, or the one around it.
    stack, at = [("", root)], 0
    names: Counter = Counter()
    nodes = [root]  # the open nodes alone
    text: list[str] = []
    article_seen = False

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            nodes[-1].parts.append(block)

    def close() -> None:
        name, node = stack.pop()
        names[name] -= 1
        if stack[-1][1] is not node:
            nodes.pop()

    while (tag := TAG.search(page, at)) is not None:
        text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        flush()
        if tag[1]:
            while names[name]:
                last = stack[-1][0]
                close()
                if last == name:
                    break
            continue
        if name in RAW:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name in CLOSED_BY.get(stack[-1][0], ()):
            close()
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in NAMED.findall(tag[3])]
        label = " ".join(value for _, value in named)
        own_id = name not in HEADINGS and not (name == "section" and (names["article"] or names["main"]))
        marks = LAYOUT.sub(" ", " ".join(value for kind, value in named if own_id or kind != "id"))
        by_name = name not in WHOLE and not MARKS.isdisjoint(re.findall(r"[a-z]+", marks))
        if name in ARTICLE and not (article_seen and READER.search(label)):
            article_seen, by_name = True, False
            for around in nodes:  # what holds an article is no advert, whatever its class says
                around.boilerplate = around.tag in AROUND
        label = " ".join(re.findall(r"[a-z]+", label))  # numbered names are alike
        node = Node(name, label, name in AROUND or by_name)
        # Deeper elements stay flat, with their text; marked ones may lie deeper, to be left out.
        if name in AROUND or len(nodes) < (2 if by_name else 1) * MAX_DEPTH:
            nodes[-1].parts.append(node)
            nodes.append(node)
        stack.append((name, nodes[-1]))
        names[name] += 1
    text.append(page[at:])
    flush()
    return root


@dataclass
class Slot:
    """A wrapper node: its element, the number of pages that have it, and its text's hash if all agree.

    ``seen`` has the smallest marks of different pages with the node, a page's
    mark being the hash of its text.  Those of the whole host are a fair sample of
    its pages, and show the node's share.
    """

    key: str
    pages: int
    seen: tuple[int, ...]
    text: int | None  # None once two pages differ; 0 without text
    children: list["Slot"] = field(default_factory=list)


def _step(path: int, key: str) -> int:
    return xxhash.xxh64_intdigest(key.encode("utf-8", "replace"), path)


def _fold(slot: Slot, node: Node) -> None:
    """Add an element to a slot, which stands for a run of like siblings."""
    node.slot = slot
    for part in node.parts:
        if isinstance(part, str):
            slot.text = xxhash.xxh64_intdigest(part.encode("utf-8", "replace"), slot.text)
        elif not part.boilerplate:
            key = f"{part.tag} {part.label}"
            if not slot.children or slot.children[-1].key != key:
                slot.children.append(Slot(key, 1, slot.seen, 0))
            part.path = _step(node.path, key)
            _fold(slot.children[-1], part)


def _texts(node: Node) -> Iterator[str]:
    """The text pieces that may be content, in page order."""
    for part in node.parts:
        if isinstance(part, str):
            yield part
        elif not part.boilerplate:
            yield from _texts(part)


def outline(page: Node) -> Slot:
    """The page's tree as the wrapper of one page."""
    root = Slot("", 1, (xxhash.xxh64_intdigest("\n".join(_texts(page)).encode("utf-8", "replace")),), 0)
    _fold(root, page)
    return root


def matching(a: list[Slot], b: list[Slot]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two sibling lists can match in order, and the pairs."""
    same = [x.key for x in a] == [y.key for y in b]
    gain = [[1 + matching(x.children, y.children)[0] if x.key == y.key and (not same or i == j) else 0
             for j, y in enumerate(b)] for i, x in enumerate(a)]
    if same:
        return sum(gain[i][i] for i in range(len(a))), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, row in enumerate(gain):
        for j, nodes in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + nodes)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge(a: Slot, b: Slot) -> Slot:
    """One wrapper for the pages of both; nodes of one side only stay in their place."""
    merged, i, j = [], 0, 0
    for x, y in matching(a.children, b.children)[1]:
        merged += [*a.children[i:x], *b.children[j:y], merge(a.children[x], b.children[y])]
        i, j = x + 1, y + 1
    merged += a.children[i:] + b.children[j:]
    if len(merged) > MAX_SIBLINGS:  # rare elements are never template; forgetting them loses no text
        least = sorted((s.pages for s in merged), reverse=True)[MAX_SIBLINGS - 1]
        merged = [s for s in merged if s.pages > least] or merged[:MAX_SIBLINGS]
    seen = tuple(sorted({*a.seen, *b.seen})[:SAMPLED_PAGES])
    return Slot(a.key, a.pages + b.pages, seen, a.text if a.text == b.text else None, merged)


def _walk(slot: Slot, path: int = 0) -> Iterator[tuple[int, Slot]]:
    for child in slot.children:
        at = _step(path, child.key)
        yield at, child
        yield from _walk(child, at)


def _mark(path: int, text: int) -> int:
    """A signed 64-bit name for a text at a place in the tree."""
    return ((path * 31 + text) & (2 ** 64 - 1)) - 2 ** 63


def template(wrapper: Slot, min_pages: int = MIN_PAGES) -> list[int]:
    """Marks of the constant nodes that most of the host's different pages have; none if those are few."""
    pages = set(wrapper.seen)
    if len(pages) < min_pages:
        return []
    return sorted({_mark(path, s.text) for path, s in _walk(wrapper)
                   if s.text and len(pages.intersection(s.seen)) >= TEMPLATE_SHARE * len(pages)})


def _articles(node: Node) -> list[Node]:
    """The outermost article elements, or none."""
    found = []
    for part in node.parts:
        if isinstance(part, Node) and not part.boilerplate:
            found += [part] if part.tag in ARTICLE else _articles(part)
    return found


def main_text(page: str | None, constant: frozenset[int] = frozenset()) -> str:
    """The page's article: blocks in page order, joined by one space, without template nodes.

    A page without an article element is read whole, and so is one whose article
    elements hold less than ``STORY_SHARE`` of its text: they are teasers beside
    the story.  Null and empty pages, and pages of nothing but markup, give an
    empty text.
    """
    root = parse(page or "")
    outline(root)
    whole, size = _content([root], constant)
    story, told = _content(_articles(root), constant)
    if constant and _articles(root):
        full, length = _content(_articles(root), frozenset())
        if told < length / 2:  # what most pages share is the article itself, in near copies
            story, told = full, length
    return " ".join(story if told >= STORY_SHARE * size and story else whole)


def _content(nodes: list[Node], constant: frozenset[int]) -> tuple[list[str], int]:
    """The text pieces under the nodes without template, and their length."""
    blocks: list[str] = []
    rest = [(n, 0) for n in reversed(nodes)]
    while rest:
        node, at = rest.pop()
        while at < len(node.parts):
            part = node.parts[at]
            at += 1
            if isinstance(part, str):
                if _mark(node.path, node.slot.text) not in constant:
                    blocks.append(part)
            elif not part.boilerplate:
                rest.append((node, at))
                node, at = part, 0
    return blocks, sum(map(len, blocks))


def _partial_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, Slot] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            slot = outline(parse(page or ""))
            wrappers[host] = merge(wrappers[host], slot) if host in wrappers else slot
        if len(wrappers) > 10_000:
            yield _packed(wrappers)
            wrappers = {}
    if wrappers:
        yield _packed(wrappers)


def _packed(wrappers: dict[str, Slot]) -> pd.DataFrame:
    part = TaskContext.get().partitionId()
    return pd.DataFrame({"host": list(wrappers), "part": part, "wrapper": [pickle.dumps(w) for w in wrappers.values()]})


def _merge_partials(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper = reduce(merge, map(pickle.loads, rows["wrapper"]))
    return pd.DataFrame({"host": [rows["host"][0]], "part": [rows["part"][0] // FAN_IN], "wrapper": [pickle.dumps(wrapper)]})


def _templates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"].tolist(), "constant": [template(pickle.loads(w)) for w in batch["wrapper"]]})


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, constant)`` for hosts with template nodes, from all of ``pages (host, html)``."""
    kind = "host string, part int, wrapper binary"
    found = staged(pages.filter("host is not null").mapInPandas(_partial_wrappers, kind), "wrappers")
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        found = (found.groupBy("host", F.floor(F.col("part") / FAN_IN).alias("group"))
                 .applyInPandas(_merge_partials, kind))
        parts = -(-parts // FAN_IN)
        if parts == 1:
            break
    return found.mapInPandas(_templates, "host string, constant array<long>").filter(F.size("constant") > 0)


def extract_text(pages: DataFrame, html_column: str = "html", url: str = "url", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name`` (replacing one of that name).

    Pages without a host in their URL share no wrapper.
    """
    python_ready(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1))
    host = F.when(host != "", host)
    constant = staged(host_templates(pages.select(host.alias("host"), F.col(html_column).alias("html"))), "templates")

    @F.pandas_udf("string")
    def read(page: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(m) if m is not None else frozenset())
                          for p, m in zip(page, marks)], dtype=object)

    known = constant.select(F.col("host").alias("_wrapper_host"), F.col("constant").alias("_wrapper_constant"))
    joined = pages.join(known, host == F.col("_wrapper_host"), "left")
    return (joined.withColumn(name, read(F.col(html_column), F.col("_wrapper_constant")))
            .drop("_wrapper_host", "_wrapper_constant"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
