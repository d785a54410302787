"""The main text of web pages, found by the ratios of their tag paths.

A page becomes a list of text blocks. Blocks with the same path of tags and
classes from the root share their statistics: characters and punctuation marks
per block, without text inside links. Both are smoothed along the page and fused
to one score; paths well below the page's mean are not content. The element that
holds nearly all content is the article, and all its blocks are the text. Unless the
page declares it as such, containers beside it that hold content belong to it too.

What its tag, role, class or id declares to be something else (menus, page
headers, footers, sidebars, notices, adverts, forms, comments) is left out first.
Inside an article a class has to say so as a whole: ``share-buttons`` does, while
``share-price`` may be what the article is about.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quotes count only where a value begins; elsewhere they are characters like others.
VALUE = r"=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|{VALUE})*+)>", re.S)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*))|([\w-]+)")
NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")

#: Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Opening one of these ends an open element of the named kinds, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements of a text rather than containers of one.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre",
               "figure", "figcaption", "table", "thead", "tbody", "tr", "td", "th", "header", "hgroup"}

OTHER_TAGS = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: Parts of class names and ids that declare something beside the article.
OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "sidebar", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "comment", "comments", "disqus", "cookie", "cookies", "consent",
    "newsletter", "subscribe", "related", "recommended", "share", "sharing", "social", "pagination", "pager", "popup",
    "modal", "login", "signup",
}
#: Such parts that count only where no part names the article.
WEAK_NAMES = {"header", "footer", "banner", "notice", "notification", "alert", "promo", "widget", "toolbar", "masthead",
              "copyright", "disclaimer", "search", "responses", "replies", "respond", "aside", "form"}
#: Parts that say nothing of their own.
CASING_NAMES = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "inner", "item", "items", "link",
                "links", "list", "panel", "post", "posts", "section", "thread", "unit", "widget", "wrap", "wrapper"}
#: Such names that an anchor inside an article may have for its subject.
SUBJECTS = {"menu", "related", "share", "sharing", "social", "navigation", "login", "signup", "consent", "search", "form", "notice"}
ARTICLE_NAMES = {"article", "content", "post", "entry", "main", "story", "body", "text", "title", "page"}
#: As in ``has-sidebar``: the element has one, it is not one.
NOT_ITSELF = {"has", "with", "no", "without"}

#: Share of the page's mean score that a path needs.
THRESHOLD = 0.3
#: Share of the content that the article's element holds.
COVERAGE = 0.8
SMOOTHING = np.array([0.25, 0.5, 0.25])


class Element(NamedTuple):
    tag: str
    path: str
    other: bool
    number: int


class Block(NamedTuple):
    text: str
    linked: int
    parents: tuple[Element, ...]


def _declares_other(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in OTHER_TAGS or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "main", "article") and not re.search("comment", attributes, re.I) or not attributes.strip():
        return False
    for name, *values, bare in ATTRIBUTE.findall(attributes):
        name, value = (name or bare).lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in OTHER_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = {part.lower() for part in NAME_PART.findall(word)}
                if parts & NOT_ITSELF or name == "id" and inside_article and parts <= SUBJECTS:
                    continue
                if inside_article and not parts <= OTHER_NAMES | WEAK_NAMES | CASING_NAMES:
                    continue
                if parts & OTHER_NAMES or parts & WEAK_NAMES and not parts & ARTICLE_NAMES:
                    return True
    return False


def text_blocks(html: str) -> list[Block]:
    """All text of a page that isn't declared to be something else, block by block."""
    blocks: list[Block] = []
    stack = [Element("", "", False, 0)]
    buffer: list[str] = []
    linked = place = count = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(buffer).split())
        if text and not stack[-1].other:
            blocks.append(Block(text, linked, tuple(x for x in stack if x.tag not in INLINE)))
        buffer.clear()
        linked = 0

    def close(down_to: int) -> None:
        nonlocal links
        if any(x.tag not in INLINE or x.other for x in stack[down_to:]):
            flush()
        links -= sum(x.tag == "a" for x in stack[down_to:])
        del stack[down_to:]

    while True:
        found = TOKEN.search(html, place)
        run = unescape(html[place:found.start() if found else len(html)])
        if run and not stack[-1].other:
            buffer.append(run)
            linked += len(run) if links else 0
        if not found:
            break
        place = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if at and (tag not in INLINE or all(x.tag in INLINE for x in stack[at:])):
                close(at)
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, place)
            place = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag == "br":
                buffer.append(" ")
            if tag == "hr":
                flush()
            continue
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in ENDS.get(tag, ()):
                    close(i)
                    if tag != "tr":
                        break
                elif stack[i].tag not in INLINE:
                    break
            flush()
        count += 1
        links += tag == "a"
        above = stack[-1]
        other = above.other or _declares_other(tag, found[3], any(x.tag in ("article", "main") for x in stack))
        if other and not above.other:
            flush()
        kind = "" if tag in TEXT_BLOCKS else "." + ".".join(re.findall(r"class\s*=\s*[\"']?([\w-]+)", found[3])[:1])
        stack.append(Element(tag, above.path if tag in INLINE else f"{above.path}/{tag}{kind}", other, count))
    flush()
    return blocks


def _content(blocks: list[Block]) -> np.ndarray:
    """Which blocks have a path whose fused ratio reaches the threshold."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for block in blocks:
        free = max(len(block.text) - block.linked, 0)
        marks = len(PUNCTUATION.findall(block.text)) if free > block.linked else 0
        totals[block.parents[-1].path] += (free, marks, 1)
    ratios = np.array([totals[block.parents[-1].path] for block in blocks])
    characters, marks = ratios[:, 0] / ratios[:, 2], ratios[:, 1] / ratios[:, 2]
    smooth = [np.convolve(np.pad(x, 1, mode="edge"), SMOOTHING, mode="valid") for x in (characters, marks)]
    fused = np.sqrt(smooth[0] * (smooth[1] + 0.1))
    return (fused >= THRESHOLD * fused.mean()) & (characters > 0)


def _container(block: Block) -> Element:
    """The innermost element around a block that isn't part of a text itself."""
    return next(element for element in reversed(block.parents) if element.tag not in TEXT_BLOCKS)


def main_text(html: str | None) -> str:
    """The article of one page: white space inside a block is one space, blocks are lines."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    content = _content(blocks)
    held: dict[Element, int] = defaultdict(int)
    for block, chosen in zip(blocks, content):
        for element in block.parents if chosen else ():
            held[element] += len(block.text)
    total = sum(len(block.text) for block, chosen in zip(blocks, content) if chosen)
    if not total:  # nothing but links: only a declared article can be one
        return "\n".join(block.text for block in blocks if any(x.tag in ("article", "main") for x in block.parents))
    around = [element for element, size in held.items() if size >= COVERAGE * total]
    around.sort(key=lambda element: element.number)
    named = [i for i, element in enumerate(around) if element.tag == "article"] or [
        i for i, element in enumerate(around) if element.tag == "main"]
    article = max((i for i, element in enumerate(around) if element.tag not in TEXT_BLOCKS), default=0)
    article = around[named[-1] if named else article]
    beside = set() if named else {_container(block) for block, chosen in zip(blocks, content) if chosen}
    inside = [block for block in blocks if article in block.parents or _container(block) in beside]
    if not any(x.tag == "h1" for block in inside for x in block.parents):
        before = blocks[:blocks.index(inside[0])]
        inside = [block for block in before if block.parents[-1].tag == "h1"][-1:] + inside
    if named:
        return "\n".join(block.text for block in inside)
    lists = {block.parents[-1].path for block in inside}
    mostly_links = {path for path in lists if sum(2 * b.linked - len(b.text) for b in inside if b.parents[-1].path == path) > 0}
    return "\n".join(block.text for block in inside if block.parents[-1].path not in mostly_links)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Return ``id, text`` with the main text of every page.

    The whole page is parsed. Null and empty pages, and pages without an article,
    have an empty text. Rows that repeat stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=["id", "text"])

    return pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).mapInArrow(
        run, pages.select(F.col(id_col).alias("id"), F.lit("").alias("text")).schema)
