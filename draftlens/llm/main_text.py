"""Main text of web pages by scoring the element tree.

Every block of text passes points to its parent and half of them to its
grandparent; ``article`` and ``main`` elements get all points from below them.
The element with most points and its well-scored siblings hold the article, as
do paragraphs and headings beside it that are not mostly links.  On pages
without ``article`` and ``main``, so does all other such text beside it.
Names such as ``sidebar`` or ``comments`` lower the points of what they hold.
Within the article an element with such a name is left out, unless it holds
one of the page's longer articles, or most of its text where nothing else is
marked as an article.  Reader comments, however long, only stay on pages that
have no other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from draftlens.llm.words import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements that end the block of text before them.
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never read, elements beside the article, and words in class, id or role that say the same.
UNREAD = set("head button select annotation annotation-xml".split())
ASIDE = set("nav aside footer dialog menu".split())
ASIDE_NAMES = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies discussion disqus footer menu modal navbar nav navigation newsletter notice notices pagination "
                  "popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Those of them that name what readers wrote.
READER_NAMES = set("comment comments discussion disqus replies reply".split())
#: Words of a block from which it counts as text that a page has beside reader comments.
TEXT_WORDS = 10
#: Words that leave the meaning of an aside's name as it is: ``related-posts`` is an aside, ``related-work`` need not be.
PLAIN_NAMES = set("area bar block bottom box button buttons container count form group icon icons inner item items left link links list outer "
                  "panel post posts right section slot top unit wrap wrapper".split())
#: How much an element says that it is no article: its name does in part or in full, or its tag does; and what its points are worth then.
PARTLY, NAMED, READERS, TAGGED = 1, 2, 3, 4
WORTH = [1.0, 0.5, 0.2, 0.2, 0.2]
#: Share of linked text from which an element counts as a list of links.
LINKED_SHARE = 0.4
#: Share of the best score that a sibling of the best element needs.
SIBLING_SHARE = 0.2


def _aside_level(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ASIDE or tag == "header" and not in_article:
        return TAGGED
    if tag == "form":
        return NAMED
    if tag in ("body", "html", "article", "main") or not attributes:
        return 0
    level = 0
    for kind, names in NAMES.findall(attributes):
        if tag in HEADINGS and kind.lower() == "id":  # made from the heading's text
            continue
        for name in names.strip("\"'").lower().split():
            words = {w for w in re.split(r"[\W\d_]+", name) if len(w) > 1}
            if words & ASIDE_NAMES:
                level = max(level, PARTLY if not words <= ASIDE_NAMES | PLAIN_NAMES else READERS if words & READER_NAMES else NAMED)
    return level


def _asides(blocks: list[tuple], tags: list[str], parent: list[int], level: list[int], size: list[int], plain: list[int]) -> tuple[list[bool], list[bool]]:
    """Which elements are left out of an article around them, and which hold ``main`` or an article of some length.

    ``size`` and ``plain`` have the characters below each element, with and without links.
    """
    aside, by_readers = [False] * len(tags), [False] * len(tags)
    for k in range(1, len(tags)):
        aside[k] = aside[parent[k]] or level[k] >= NAMED
        by_readers[k] = by_readers[parent[k]] or level[k] == READERS
    other_text = any(not aside[node] and tags[node] not in HEADINGS and 2 * linked < len(text) and len(text.split()) >= TEXT_WORDS
                     for node, text, linked, _ in blocks)
    articles = [k for k, tag in enumerate(tags) if tag == "article" and not by_readers[k]]
    only_readers = not articles and not other_text
    longest = max((plain[k] for k in articles), default=0)
    holds = [tag == "main" for tag in tags]
    for k in articles:
        holds[k] = 2 * plain[k] >= longest
    for k in range(len(tags) - 1, 0, -1):
        holds[parent[k]] |= holds[k]
    out = [False] * len(tags)
    for k, said in enumerate(level):
        if said == READERS:
            out[k] = not only_readers and not holds[k]
        elif said:
            most = 2 * plain[k] > plain[0] and (said == TAGGED or holds[k] or not holds[0])
            out[k] = not (most and holds[k] if said == TAGGED else most or holds[k] or said == PARTLY and size[k] - plain[k] <= LINKED_SHARE * size[k])
    return out, holds


def _scores(blocks: list[tuple], tags: list[str], parent: list[int], home: list[int], level: list[int], out: list[bool], holds: list[bool]) -> list[float]:
    """Points of each element.  Those of an aside are lowered and stay within it, unless it holds the article."""
    score, worth, edge = [0.0] * len(tags), [1.0] * len(tags), [0] * len(tags)
    for k in range(1, len(tags)):
        worth[k] = worth[parent[k]] * (0 if level[k] >= READERS and out[k] else WORTH[level[k]])
        edge[k] = k if level[k] >= NAMED and not holds[k] else edge[parent[k]]
    for node, text, linked, _ in blocks:
        points = worth[node] * (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - linked / len(text))
        above = node if tags[node] in ("div", "article", "main", "section", "td", "body", "#page") else parent[node]
        gets = {above: points}
        gets.setdefault(parent[above], points / 2)
        area = home[above]
        while area:
            gets[area] = points
            area = home[parent[area]]
        for k, p in gets.items():
            if k >= edge[node]:  # elements above the aside have lower numbers
                score[k] += p
    return score


def _join(pieces: Iterable[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by line feeds.

    White space within a block becomes one blank and character references are
    decoded.  Menus, headers outside the article, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out.  Null,
    empty and textless pages give an empty string.
    """
    html = html or ""
    parent, tags, home, drop, link, level = [0], ["#page"], [0], [False], [False], [0]
    size, plain = [0], [0]
    open_nodes, blocks, pieces, linked = [0], [], [], 0

    def close_block() -> None:
        nonlocal linked, pieces
        text = _join(piece for _, piece in pieces)
        if text:
            node = open_nodes[-1]
            while tags[node] not in BLOCKS and node:
                node = parent[node]
            blocks.append((node, text, linked, pieces))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        node = open_nodes[-1]
        if text and not drop[node]:
            pieces.append((node, text))
            if not text.isspace():
                size[node] += len(text)
                if not link[node]:
                    plain[node] += len(text)
            if link[node]:
                linked += len(text)

    end = 0
    depth = {"#page": 1}
    for found in MARKUP.finditer(html):
        add(html[end:found.start()])
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            add(" ")
        if found[2]:
            if depth.get(tag):
                while True:
                    gone = tags[open_nodes.pop()]
                    depth[gone] -= 1
                    if gone == tag:
                        break
            continue
        if tag in VOID:
            continue
        for ended in (tag,) if tag in ("li", "dt", "dd", "tr", "td", "th") else ("p",) if tag in BLOCKS else ():
            top = next((k for k in reversed(open_nodes[-8:]) if tags[k] == ended or tags[k] in BLOCKS), 0)
            while tags[top] == ended and depth.get(ended):
                gone = tags[open_nodes.pop()]
                depth[gone] -= 1
                if gone == ended:
                    break
        up, node = open_nodes[-1], len(tags)
        parent.append(up)
        tags.append(tag)
        home.append(node if tag in ("article", "main") else home[up])
        drop.append(drop[up] or tag in UNREAD)
        level.append(_aside_level(tag, found[4] or "", bool(home[up])))
        link.append(tag == "a" or link[up])
        size.append(0)
        plain.append(0)
        open_nodes.append(node)
        depth[tag] = depth.get(tag, 0) + 1
    add(html[end:])
    close_block()
    if not blocks:
        return ""
    for k in range(len(tags) - 1, 0, -1):
        size[parent[k]] += size[k]
        plain[parent[k]] += plain[k]
    out, holds = _asides(blocks, tags, parent, level, size, plain)
    score = _scores(blocks, tags, parent, home, level, out, holds)
    best = max(range(len(score)), key=lambda k: (score[k], -k))
    above = best
    while above:
        out[above] = False
        above = parent[above]
    marked = bool(home[best])
    if not marked:  # an element around nothing but the best one has the siblings that count
        left = [0] * len(tags)
        for node, text, _, _ in blocks:
            left[node] += len(text)
        for k in range(len(tags) - 1, 0, -1):
            left[parent[k]] += 0 if out[k] else left[k]
        while best and left[parent[best]] == left[best]:
            best = parent[best]
    kept = [False] * len(tags)
    for node in range(len(tags)):
        beside = node and parent[node] == parent[best] and (
            score[node] >= SIBLING_SHARE * score[best]
            or (not marked or tags[node] == "p" or tags[node] in HEADINGS) and size[node] - plain[node] <= LINKED_SHARE * size[node])
        kept[node] = node == best or bool(beside) or kept[parent[node]]
        out[node] |= out[parent[node]]
    texts = (text if not any(out[k] for k, _ in parts) else _join(piece for k, piece in parts if not out[k])
             for node, text, linked, parts in blocks
             if kept[node] or not marked and node == parent[best] and linked <= LINKED_SHARE * len(text))
    return "\n".join(filter(None, texts))


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, and ``text``: the main text of the whole page.

    A column of ``pages`` that is named ``text`` is replaced.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    schema = StructType([pages.schema[c] for c in others]).add("text", "string")
    return pages.select(*others, "html").mapInArrow(run, schema)
