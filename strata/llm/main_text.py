"""The main text of web pages, without menus, notices, adverts and other furniture.

A page becomes a flat list of text blocks. Each is described by its number of words and share of linked words,
the same of the blocks before and after it, and where it lies; a decision tree, trained on a small table of
labelled blocks, tells which belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import chunks

BATCH_BYTES = 4_000_000

#: Comments and elements that only their own end tag closes; without it they go on to the end of the page.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?!title\s*/>)(script|style|noscript|template|iframe|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_UNREAD = frozenset("svg object canvas button select".split())  # elements with markup inside, but no text of the page
_NEVER_UNREAD = frozenset("body article main nav header footer aside form section".split())  # what none of them can hold
_NEVER_DRAWN = frozenset("p div h1 h2 h3 h4 h5 h6 ul ol dl table blockquote".split())  # what ends a drawing
_TAG = re.compile(r"<(?:(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|[!?][^>]*>|/?[a-zA-Z][^<>]*\Z)")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("article main nav header footer aside form dialog menu div section ul ol dl table details figure blockquote".split())
_FURNITURE = frozenset("nav footer aside dialog menu".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_FURNITURE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sidebar|menu|nav\w*|footer|breadcrumbs?|comments?|respond|repl(?:y|ies)|cookies?|consent|gdpr|notices?|alert"
    r"|promo\w*|sponsor\w*|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|search|popup|modal|widgets?|pagination|pager"
    r"|toolbar|copyright|disclaimer|contentinfo|complementary)(?![a-z])",
    re.IGNORECASE,
)
_OWN_TEXT_NAME = re.compile(
    r"(?<![a-z])(?:comments?|respond|repl(?:y|ies)|cookies?|consent|gdpr|notices?|alert|advert\w*|related|recommend\w*|disclaimer|copyright)(?![a-z])",
    re.IGNORECASE,
)
#: What an element looks like: part of the page; furniture or a wrapper that is named after it; furniture; comments, notices and the like.
_PLAIN, _MAYBE, _SURE, _OWN_TEXT = range(4)

#: Blocks of invented pages, as counted and judged by hand. region: 0 in a menu, footer, advert or the like; 1 outside
#: the article of a page that marks it; 2 on a page that marks none; 3 in the marked article. heading: in h1 to h6.
LABELLED_BLOCKS = """
region heading words links words_before links_before words_after links_after article
0 0 1 1.0 0 0.0 1 1.0 0
0 0 1 1.0 1 1.0 1 1.0 0
0 0 9 0.0 1 1.0 7 0.0 0
0 0 14 0.0 1 1.0 40 0.0 0
0 0 60 0.0 30 0.0 45 0.0 0
0 0 35 0.1 50 0.0 0 0.0 0
0 1 3 0.0 70 0.0 20 0.0 0
0 0 8 0.2 55 0.0 0 0.0 0
0 0 120 0.0 80 0.0 5 1.0 0
0 0 44 0.0 21 0.0 37 0.0 0
0 0 28 0.0 44 0.0 52 0.0 0
0 0 17 0.1 33 0.0 90 0.0 0
0 1 6 0.0 12 0.0 48 0.0 0
0 1 2 0.0 64 0.0 31 0.0 0
0 0 75 0.0 2 0.0 18 0.2 0
0 0 22 0.0 15 0.0 11 0.0 0
0 0 51 0.0 9 0.0 0 0.0 0
1 0 4 0.0 1 1.0 12 0.0 0
1 0 25 0.0 2 1.0 8 0.0 0
1 0 2 1.0 3 1.0 9 0.0 0
1 1 5 0.0 40 0.0 6 1.0 0
1 0 70 0.0 60 0.0 3 0.0 0
1 0 33 0.0 18 0.0 41 0.0 0
1 1 4 0.0 55 0.0 26 0.0 0
1 0 19 0.0 4 0.0 36 0.0 0
1 0 48 0.1 33 0.0 15 0.0 0
2 0 1 1.0 0 0.0 1 1.0 0
2 0 2 1.0 2 1.0 3 1.0 0
2 0 6 0.9 3 1.0 5 0.8 0
2 0 3 0.0 2 1.0 4 1.0 0
2 0 5 0.0 3 1.0 2 0.0 0
2 0 8 0.1 4 0.0 0 0.0 0
2 0 12 0.7 60 0.0 9 0.8 0
2 0 7 0.0 6 0.0 3 1.0 0
2 1 4 0.0 3 1.0 2 1.0 0
2 0 30 0.6 12 0.9 25 0.7 0
2 1 7 0.0 2 1.0 45 0.0 1
2 1 4 0.0 50 0.0 62 0.0 1
2 0 45 0.0 7 0.0 60 0.0 1
2 0 80 0.1 45 0.0 33 0.0 1
2 0 22 0.0 80 0.0 51 0.0 1
2 0 6 0.0 52 0.0 71 0.0 1
2 0 38 0.2 66 0.0 4 1.0 1
2 0 150 0.0 3 1.0 2 1.0 1
2 0 19 0.0 40 0.1 28 0.0 1
2 0 7 1.0 45 0.0 6 1.0 0
2 0 9 1.0 7 1.0 5 1.0 0
2 0 6 1.0 9 1.0 4 0.0 0
2 0 5 1.0 62 0.0 3 0.0 0
2 0 10 1.0 31 0.0 2 1.0 0
2 0 1 1.0 24 0.0 2 1.0 0
2 0 2 1.0 1 1.0 5 0.0 0
2 0 1 1.0 1 1.0 33 0.0 0
2 1 3 0.0 2 1.0 12 0.0 1
2 1 6 0.0 1 1.0 18 0.0 1
2 1 2 0.0 37 0.0 15 0.0 1
2 0 12 0.0 3 0.0 0 0.0 1
2 0 14 0.0 6 0.0 4 0.0 1
2 0 11 0.0 2 0.0 1 1.0 1
2 0 5 0.0 41 0.0 7 0.0 1
2 0 7 0.0 5 0.0 9 0.0 1
2 0 26 0.3 13 0.0 17 0.0 1
2 0 55 0.0 40 0.0 8 1.0 1
2 0 31 0.0 12 0.0 9 1.0 1
2 0 68 0.1 5 0.0 7 1.0 1
2 0 13 0.0 29 0.0 10 1.0 1
2 0 9 0.0 44 0.0 3 0.0 1
2 0 4 0.0 35 0.0 3 1.0 0
2 0 3 0.0 58 0.0 2 1.0 0
2 0 4 0.0 8 1.0 2 1.0 0
3 1 6 0.0 9 0.0 30 0.0 1
3 1 2 0.0 14 0.0 0 0.0 1
3 0 1 0.0 40 0.0 25 0.0 1
3 0 1 0.0 1 1.0 2 0.0 1
3 0 3 0.0 6 0.0 8 0.0 1
3 0 40 0.0 6 0.0 55 0.0 1
3 0 90 0.3 40 0.0 12 0.0 1
3 0 12 0.5 90 0.0 31 0.0 1
3 0 2 0.0 31 0.0 7 0.2 1
3 0 17 0.1 4 1.0 8 0.1 1
3 0 4 0.0 22 0.0 2 1.0 1
3 0 2 0.0 35 0.0 1 1.0 1
3 0 5 0.0 2 1.0 0 0.0 1
3 0 3 0.0 1 0.0 2 0.0 1
3 1 5 1.0 4 0.0 38 0.0 1
3 1 2 1.0 1 1.0 44 0.0 1
3 1 3 1.0 0 0.0 9 1.0 1
3 0 16 1.0 35 0.0 48 0.0 1
3 0 5 1.0 41 0.0 27 0.0 1
3 0 3 1.0 52 0.0 36 0.0 1
3 0 7 1.0 1 0.0 9 1.0 1
3 0 9 1.0 7 1.0 6 1.0 1
3 0 6 1.0 9 1.0 8 1.0 1
3 0 8 0.9 6 1.0 0 0.0 1
3 0 5 1.0 4 1.0 4 1.0 1
3 0 4 1.0 5 1.0 1 1.0 1
3 0 5 1.0 1 0.0 4 1.0 1
3 0 1 1.0 1 1.0 1 1.0 0
3 0 2 1.0 1 1.0 2 1.0 0
3 0 1 1.0 2 1.0 3 1.0 0
3 0 3 1.0 2 1.0 1 1.0 0
3 0 2 1.0 30 0.0 2 1.0 0
3 0 1 1.0 45 0.0 1 1.0 0
"""


class Block(NamedTuple):
    text: str
    region: int
    heading: int
    words: int
    links: float


class Element(NamedTuple):
    name: str
    around: int  # number of the element that it lies in
    look: int


def _look(name: str, attributes: str) -> int:
    """What a container looks like by its tag and by the words of its class, id and role."""
    look = _SURE if name in _FURNITURE else _MAYBE if name == "form" else _PLAIN
    for value in _NAMES.findall(attributes):
        for word in value.strip("\"'").split():
            if furniture := _FURNITURE_NAME.search(word):
                look = max(look, _OWN_TEXT if _OWN_TEXT_NAME.search(word) else _SURE if furniture[0] == word else _MAYBE)
    return look


def _regions(elements: list[Element], unlinked: list[float]) -> list[int]:
    """Whether each element is furniture (0), the article (3) or neither (1), given the unlinked words right inside each.

    An element named after furniture may also lay out the whole page, as "content-sidebar-wrap" does. It is taken
    as such if it has most of the text and no article is marked elsewhere. <main> is the article in any wrapper.
    """
    looks = [_PLAIN]
    for name, around, look in elements[1:]:
        looks.append(_PLAIN if name == "main" and looks[around] < _OWN_TEXT else max(looks[around], look))
    marked = any(e.name in ("article", "main") and look == _PLAIN for e, look in zip(elements, looks, strict=True))
    inside = [n if look < _SURE else 0.0 for n, look in zip(unlinked, looks, strict=True)]
    for number in range(len(elements) - 1, 0, -1):
        inside[elements[number].around] += inside[number]
    regions = [1]
    for number, (name, around, look) in enumerate(elements[1:], 1):
        region = regions[around]
        wraps = look == _PLAIN or (look == _MAYBE and not marked and 2 * inside[number] > inside[0])
        if name == "main" and looks[number] == _PLAIN:
            region = 3
        elif region == 0 or not wraps or (name == "header" and region != 3):
            region = 0
        elif name == "article":
            region = 3
        regions.append(region)
    return regions


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order; inline tags don't end a block, all others do."""
    page = _HIDDEN.sub(" ", page)
    blocks: list[tuple[list[str], list[str], int, int]] = []
    elements = [Element("", 0, _PLAIN)]  # the page and its containers
    open_tags = [0]  # their numbers
    parts: list[str] = []
    linked: list[str] = []
    heading, in_link, at = 0, False, 0
    unread: list[str] = []  # the unread element that is open, and the elements open inside it

    def finish() -> None:
        nonlocal parts, linked
        if parts:
            blocks.append((parts, linked, open_tags[-1], heading))
            parts, linked = [], []

    for tag in _TAG.finditer(page):
        if tag.start() > at and not unread:
            parts.append(page[at : tag.start()])
            if in_link:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if unread:
            if tag[1] and name in unread:
                while unread.pop() != name:
                    pass
                continue
            if tag[1]:  # the end of an element around it ends it too
                ended = name == "body" or (name in _CONTAINERS and any(name == elements[number].name for number in open_tags))
            else:
                drawn = unread[0] == "svg" and "foreignobject" not in unread
                ended = name in _NEVER_UNREAD or (drawn and name in _NEVER_DRAWN) or (name == unread[0] and name in ("button", "select"))
            if not ended:
                if not tag[1] and not tag[3].endswith("/") and (name in _CONTAINERS or name in _UNREAD or name == "foreignobject"):
                    unread.append(name)
                continue
            unread = []
        if name in _UNREAD:
            if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                unread = [name]
            parts.append(" ")
            continue
        if name == "a":
            in_link = not tag[1]
        if name in _INLINE:
            continue
        finish()
        if name[0] == "h" and name[1:].isdigit():
            heading = int(not tag[1])
        elif name in _CONTAINERS and not tag[1]:
            if name in ("article", "main"):  # a form around it is no form to fill in
                for number in open_tags:
                    if elements[number].name == "form" and elements[number].look == _MAYBE:
                        elements[number] = elements[number]._replace(look=_PLAIN)
            elements.append(Element(name, open_tags[-1], _look(name, tag[3])))
            open_tags.append(len(elements) - 1)
        elif name in _CONTAINERS and any(name == elements[number].name for number in open_tags):
            while elements[open_tags.pop()].name != name:
                pass
            heading, in_link = 0, False
    if not unread:
        parts.append(page[at:])
    finish()
    found = []
    unlinked = [0.0] * len(elements)
    for parts, linked, number, heading in blocks:
        if words := unescape("".join(parts)).split():
            links = min(1.0, len(unescape(" ".join(linked)).split()) / len(words)) if linked else 0.0
            unlinked[number] += len(words) * (1 - links)
            found.append(Block(" ".join(words), number, heading, len(words), links))
    regions = _regions(elements, unlinked)
    if 3 not in regions:
        regions = [2 if region == 1 else region for region in regions]
    return [block._replace(region=regions[block.region]) for block in found]


def described(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Each block's features, in the order of the labelled table."""
    edge = Block("", 0, 0, 0, 0.0)
    around = zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False)
    return [(b.region, b.heading, b.words, b.links, a.words, a.links, c.words, c.links) for a, b, c in around]


def train_tree(rows: list[tuple[float, ...]], depth: int = 6):
    """A decision tree for rows that end in their label: nested (feature, bound, tree up to it, tree beyond), or a label."""
    ones = sum(r[-1] for r in rows)
    if depth == 0 or ones in (0, len(rows)):
        return int(2 * ones > len(rows))
    impurity = lambda part: sum(r[-1] for r in part) * (1 - sum(r[-1] for r in part) / len(part))
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            parts = [r for r in rows if r[feature] <= low], [r for r in rows if r[feature] > low]
            score = sum(map(impurity, parts))
            if best is None or score < best[0]:
                best = score, feature, (low + high) / 2, parts
    if best is None:
        return int(2 * ones > len(rows))
    return best[1], best[2], *(train_tree(part, depth - 1) for part in best[3])


def classify(tree, row: tuple[float, ...]) -> int:
    """The tree's label for a row."""
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def labelled_blocks() -> list[tuple[float, ...]]:
    """The rows of LABELLED_BLOCKS."""
    return [tuple(map(float, line.split())) for line in LABELLED_BLOCKS.split("\n")[2:-1]]


def main_text(page: str | None, tree) -> str:
    """The article's blocks, joined by one space."""
    blocks = text_blocks(page or "")
    return " ".join(b.text for b, row in zip(blocks, described(blocks), strict=True) if classify(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the article of each page; a row for each input row.

    `pages` has page_id, url and html; other columns are ignored. Character references are decoded and white space
    inside a block becomes one space. Pages without an article, or with null html, have an empty text.
    """
    tree = train_tree(labelled_blocks())

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html", BATCH_BYTES):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
