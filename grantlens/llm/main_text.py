"""Main text of web pages by gradient-boosted trees over DOM elements.

Every block element gets features of its own markup, of its subtree (text,
links, density), of its ancestors and of its siblings. The trees score how
likely it holds main text, and a pass from the leaves up picks the set of
elements with the highest total in which nothing is kept inside an element
that is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.boosted_trees import Trees, fit_trees
from grantlens.llm.dom import HIDDEN, INLINE, Page, read_page
from grantlens.llm.layouts import Layout

TRAINING_PAGES = 1000
PAGES_AT_ONCE = 200
TAGS = (
    "nav header footer aside form button article main section div p h1 h2 h3 h4 ul ol li blockquote pre table tr td "
    "figure figcaption dl address fieldset label select body"
).split()
TAG_PLACE = {tag: i for i, tag in enumerate(TAGS)}
TOKEN_GROUPS = [
    set(words.split())
    for words in (
        "nav navbar navigation menu topnav tabs breadcrumb breadcrumbs toc pagination links",
        "header masthead topbar brand logo",
        "footer copyright legal colophon bottom",
        "sidebar aside rail widget related recommended popular trending more secondary",
        "cookie consent notice banner alert gdpr popup modal subscribe newsletter paywall signup",
        "ad ads advert adverts sponsor sponsored promo advertisement advertising",
        "comments comment thread replies reply discussion responses disqus",
        "share social sharing follow tools",
        "article content post entry main story text body",
    )
]
AROUND = ("nav", "header", "footer", "aside", "form", "article", "main")
AROUND_PLACE = {tag: i for i, tag in enumerate(AROUND)}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
MARKS = frozenset(".,;:!?")


def page_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """The block elements of a page and a row of features for each."""
    count = len(page.tag)
    block = page.block
    own, linked, marks, first = np.zeros(count), np.zeros(count), np.zeros(count), np.full(count, -1.0)
    in_link, seen = [False] * count, 0.0
    for i in range(1, count):
        in_link[i] = page.tag[i] == "a" or in_link[page.parent[i]]
    for element, text in page.texts:
        length = len(text)
        at = block[element]
        if first[at] < 0:
            first[at] = seen
        own[at] += length
        seen += length
        marks[at] += sum(map(text.count, MARKS))
        if in_link[element]:
            linked[at] += length
    text, links, points, inside = own.copy(), linked.copy(), marks.copy(), np.ones(count)
    children, place, depth = np.zeros(count), np.zeros(count), np.zeros(count)
    groups, around = np.zeros((count, len(TOKEN_GROUPS))), np.zeros((count, len(AROUND)))
    above = np.zeros((count, len(TOKEN_GROUPS)))
    for i in range(1, count):
        parent = page.parent[i]
        depth[i] = depth[parent] + 1
        place[i] = children[parent]
        children[parent] += 1
        above[i] = np.maximum(above[parent], groups[parent])
        around[i] = around[parent]
        if page.tag[i] in AROUND_PLACE:
            around[i, AROUND_PLACE[page.tag[i]]] = 1
        if page.tokens[i]:
            groups[i] = [not page.tokens[i].isdisjoint(g) for g in TOKEN_GROUPS]
    for i in range(count - 1, 0, -1):
        for total in (text, links, points, inside):
            total[page.parent[i]] += total[i]
    parent = np.maximum(page.parent, 0)
    tags = np.zeros((count, len(TAGS)))
    for i, tag in enumerate(page.tag):
        if tag in TAG_PLACE:
            tags[i, TAG_PLACE[tag]] = 1
    numbers = np.stack(
        [
            np.log1p(own), np.log1p(text), links / (text + 1), points / (text + 1), text / (inside + 1), inside,
            text / max(text[0], 1), text / (text[parent] + 1), depth, place, children, children[parent], first / max(seen, 1),
            links[parent] / (text[parent] + 1), np.log1p(text[parent]),
        ],
        1,
    )
    blocks = np.flatnonzero([i > 0 and page.tag[i] not in INLINE for i in range(count)])
    return blocks, np.concatenate([numbers, tags, groups, above, around], 1)[blocks]


@cache
def extraction_trees(pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted to ``pages`` generated layouts (seeds 0, 1, ...)."""
    rows, labels = [], []
    for seed in range(pages):
        html, main = Layout(seed).page()
        blocks, features = page_features(read_page(html))
        rows.append(features)
        labels.append(np.array([False, *main])[blocks])
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def kept_elements(page: Page, blocks: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """The best set of elements: dropped ones hold nothing that is kept.

    Against dropping it whole, an element is worth its own log odds plus what
    its children are worth where that is positive. A plain paragraph goes with its
    neighbours: it stays wherever another one of the same element does."""
    worth = np.zeros(len(page.tag))
    worth[blocks] = log_odds
    for i in range(len(worth) - 1, 0, -1):
        worth[page.parent[i]] += max(worth[i], 0)
    plain = [tag in PARAGRAPHS and not tokens for tag, tokens in zip(page.tag, page.tokens, strict=True)]
    for i, tag in enumerate(page.tag):
        if tag == "a" or tag not in INLINE and i:
            plain[page.block[page.parent[i]]] = False  # a link, or a block, inside
    with_text = {(page.parent[i], page.tag[i]) for i in blocks.tolist() if plain[i] and worth[i] > 0}
    kept = [True] * len(worth)
    for i in range(1, len(worth)):
        stays = page.tag[i] in INLINE or worth[i] > 0 or plain[i] and (page.parent[i], page.tag[i]) in with_text
        kept[i] = kept[page.parent[i]] and stays and page.tag[i] not in HIDDEN
    return kept


def joined_text(page: Page, kept: list[bool]) -> str:
    """The text of kept elements: blocks in page order, one to a line."""
    lines: list[list[str]] = []
    last = -1
    for element, text in page.texts:
        block = page.block[element]
        if block != last:
            lines.append([])
            last = block
        if kept[element]:
            lines[-1].append(text)
    found = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(line for line in found if line)


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page; a null or empty page has none."""
    read = [read_page(html or "") for html in pages]
    found = [page_features(page) for page in read]
    log_odds = trees.log_odds(np.concatenate([rows for _, rows in found])) if found else np.zeros(0)
    ends = np.cumsum([len(blocks) for blocks, _ in found])
    return [
        joined_text(page, kept_elements(page, blocks, log_odds[end - len(blocks) : end]))
        for page, (blocks, _), end in zip(read, found, ends, strict=True)
    ]


def extract_main_text(pages: DataFrame, html_col: str = "html", trees: Trees | None = None) -> DataFrame:
    """``pages`` with ``text`` instead of the HTML, one row per row.

    The whole HTML is read. A null or empty page, or one without main text,
    has an empty ``text``; nulls elsewhere and repeated rows are kept as they
    are. A column of ``pages`` already named ``text`` is replaced. Without
    ``trees``, those of :func:`extraction_trees` are fitted first.
    """
    model = trees or extraction_trees()
    keep = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*keep, F.col(html_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(first, PAGES_AT_ONCE)
                texts = pa.array(main_texts(batch.column(len(keep)).to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
