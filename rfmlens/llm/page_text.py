"""Extracts the main text of web pages.

Markup names some blocks of a page: an article is text, a menu or an advert is not. Lines that no
element names are judged by page differencing. Pages of a host are ordered by URL path, and each
page is aligned with the pages before and after it by their longest common subsequence of lines.
What a page shares with such a neighbour belongs to the site's template and is deleted. Neighbours
that are nearly equal may be copies, so the next page that differs is taken in their place.

A line inside an article is never deleted for being shared: articles quote each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize, small_side

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"<]*"|'[^'<]*'|[^>"'])*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLUTTER = frozenset("nav footer aside form header head button select dialog menu".split())
_TEXT = frozenset(("article", "main"))
#: Elements that a heading or a text passage never is, so that their id names their purpose.
_CONTAINERS = frozenset("div section ul ol dl table".split())
_CLUTTER_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup|promo|"
    r"related|share|sidebar|social|sponsor\w*|subscribe|widget)"
)
_PLACE_WORDS = r"(?:area|bar|block|bottom|box|buttons?|container|global|items?|left|links?|list|main|page|primary|right|secondary|section|site|top|wrapper|\d+)"
_CLUTTER_CLASS = re.compile(
    rf"""(?<![\w-])(?:class|role)\s*=\s*(?:"[^"]*?|'[^']*?|[^\s"'>]*?)(?<![a-z]){_CLUTTER_WORDS}(?![a-z])""", re.IGNORECASE
)
#: An id that says nothing but that the element is clutter, and where.
_CLUTTER_ID = re.compile(
    rf"""(?<![\w-])id\s*=\s*["']?(?:{_PLACE_WORDS}[-_]?)*{_CLUTTER_WORDS}(?:[-_]?(?:{_CLUTTER_WORDS}|{_PLACE_WORDS}))*(?=["'\s>]|\Z)""", re.IGNORECASE
)
#: Elements whose end tag may be left out: which starts end them, and the element that they cannot leave.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
_ENDED_BY_START = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(_CELLS, (_CELLS, frozenset(("table",)))),
    "tr": (_CELLS | {"tr"}, frozenset(("table",))),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr", "caption", "colgroup"}, frozenset(("table",)))),
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
        "pre section table ul".split(),
        (frozenset(("p",)), _CELLS | {"table", "button"}),
    ),
}
_SPACE = re.compile(r"\s+")
#: Pages that are aligned in one task.
BLOCK_PAGES = 512
#: Pages that share more of their lines than this are copies, or short pages in a long template.
_ALIKE = 0.8


def _kind(name: str, attributes: str, in_article: bool) -> str:
    """Whether an element is the page's text, clutter, or neither."""
    if name in _TEXT:
        return "text"
    if (name in _CLUTTER and not (name == "header" and in_article)) or _CLUTTER_CLASS.search(attributes):
        return "clutter"
    return "clutter" if name in _CONTAINERS and _CLUTTER_ID.search(attributes) else ""


def _ended_by(name: str, open_: list[tuple[str, str]]) -> int:
    """How many open elements stay open when an element starts: those with omitted end tags may end."""
    stay = len(open_)
    ends, within = _ENDED_BY_START.get(name, (frozenset(), frozenset()))
    for i in range(len(open_) - 1, -1, -1) if ends else ():
        if open_[i][0] in within:
            break
        if open_[i][0] in ends:
            stay = i
    return stay


def page_blocks(html: str) -> tuple[list[str], list[bool]]:
    """The text blocks of a page in order, and whether each stands in an article.

    Leaves out elements that are never main text. A list item, paragraph, heading or other block
    element ends the block before it; text-level elements do not. Elements without an end tag end
    where HTML says, at a following sibling or with their parent.
    """
    blocks: list[str] = []
    in_article: list[bool] = []
    open_: list[tuple[str, str]] = []
    piece: list[str] = []

    def end_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(piece))).strip()
        piece.clear()
        if text:
            blocks.append(text)
            in_article.append(any(kind == "text" for _, kind in open_))

    clutter, at = 0, 0
    for mark in _MARKUP.finditer(html):
        if not clutter:
            piece.append(html[at : mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name == "br" and not clutter:
            piece.append(" ")
        kind = ""
        if mark[2]:
            stay = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), len(open_))
        else:
            stay = _ended_by(name, open_)
            kind = _kind(name, mark[4], any(x == "text" for _, x in open_[:stay]))
        if not clutter and (name not in _INLINE or kind):
            end_block()
        clutter -= sum(x == "clutter" for _, x in open_[stay:])
        del open_[stay:]
        if not mark[2] and name not in _VOID and not mark[4].endswith("/"):
            open_.append((name, kind))
            clutter += kind == "clutter"
    if not clutter:
        piece.append(html[at:])
        end_block()
    return blocks, in_article


def _common_lengths(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Length of the longest common subsequence of `left` with each beginning of `right`.

    One bit per line of `right` is cleared where the length grows; each line of `left` changes all bits at once.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << j
    everything = (1 << len(right)) - 1
    same = everything
    for line in left:
        hit = same & places.get(line, 0)
        same = ((same + hit) | (same - hit)) & everything
    bits = np.unpackbits(np.frombuffer(same.to_bytes(len(right) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(right)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Places in `left` of a longest common subsequence with `right`.

    Equal beginnings and ends are set aside first. The rest takes time in proportion to its pairs of
    equal lines. Where lines repeat so often that these are too many, `left` is cut in half and
    each half aligned with its best part of `right`.
    """
    begin, end = 0, 0
    shorter = min(len(left), len(right))
    while begin < shorter and left[begin] == right[begin]:
        begin += 1
    while end < shorter - begin and left[-1 - end] == right[-1 - end]:
        end += 1
    found = {*range(begin), *range(len(left) - end, len(left))}
    left, right = left[begin : len(left) - end], right[begin : len(right) - end]
    places: dict[str, list[int]] = {}
    for j in range(len(right) - 1, -1, -1):
        places.setdefault(right[j], []).append(j)
    if len(left) > 1 and sum(len(places.get(line, ())) for line in left) > 16 * (len(left) + len(right)):
        half = len(left) // 2
        lengths = _common_lengths(left[:half], right) + _common_lengths(left[half:][::-1], right[::-1])[::-1]
        cut = int(lengths.argmax())
        found |= {begin + i for i in common_lines(left[:half], right[:cut])}
        return found | {begin + half + i for i in common_lines(left[half:], right[cut:])}
    ends: list[int] = []
    last: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(left):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = i, last[k - 1] if k else None
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    link = last[-1] if last else None
    while link is not None:
        found.add(begin + link[0])
        link = link[1]
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 64):
            part = batch.slice(begin, 64)
            parsed = [page_blocks(html or "") for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("page_id"), part.column("url"),
                    pa.array([p[0] for p in parsed], type=pa.list_(pa.string())), pa.array([p[1] for p in parsed], type=pa.list_(pa.bool_())),
                ],
                ["page_id", "url", "blocks", "in_article"],
            )


def template_lines(pages: Sequence[Sequence[str]]) -> list[set[int]]:
    """Places of the template's lines in every page of a host; the pages are in order of URL.

    Each page is aligned with the nearest pages before and after its run of similar pages. Where
    there is none, what it shares with two others of the run is the template, if all three differ.
    """
    def aligned(i: int, j: int) -> tuple[set[int], bool]:
        common = common_lines(pages[i], pages[j])
        return common, len(common) > _ALIKE * max(len(pages[i]), len(pages[j]))

    begins = [i for i in range(len(pages)) if not i or (pages[i] != pages[i - 1] and not aligned(i, i - 1)[1])]
    found = []
    for begin, end in zip(begins, [*begins[1:], len(pages)], strict=True):
        kinds: list[int] = []
        for i in range(begin, end):
            if len(kinds) < 3 and all(pages[i] != pages[k] for k in kinds):
                kinds.append(i)
        for i in range(begin, end):
            near = [aligned(i, j) for j in (begin - 1, end) if 0 <= j < len(pages)]
            shared = [common for common, alike in near if not alike]
            others = [k for k in kinds if pages[k] != pages[i]][:2]
            if not shared and len(others) == 2:
                shared = [aligned(i, others[0])[0] & aligned(i, others[1])[0]]
            found.append(set().union(*shared))
    return found


def _difference(block: pa.Table) -> pa.Table:
    """Delete from the pages of a block what they share with their neighbours."""
    pages = block.sort_by("rank").to_pylist()
    lines = [[x for x, sure in zip(p["blocks"], p["in_article"], strict=True) if not sure] for p in pages]
    template = [places for _, group in groupby(range(len(pages)), lambda i: pages[i]["host"]) for places in template_lines([lines[i] for i in group])]
    kept = []
    for i, page in enumerate(pages):
        if not page["own"]:
            continue
        free = iter(range(len(lines[i])))
        text = [x for x, sure in zip(page["blocks"], page["in_article"], strict=True) if sure or next(free) not in template[i]]
        kept.append({"page_id": page["page_id"], "url": page["url"], "blocks": text})
    kind = block.schema
    return pa.Table.from_pylist(kept, schema=pa.schema([kind.field("page_id"), kind.field("url"), kind.field("blocks")]))


def _ranked(pages: DataFrame) -> DataFrame:
    """Number the pages by host and URL path, without bringing a host into one task."""
    order = ["host", "path", "url", "page_id", F.xxhash64("blocks")]
    ordered = pages.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = materialize(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    rank = F.col("before") + F.col("place").bitwiseAND(2**33 - 1)
    return ordered.join(small_side(parts), part == F.col("part")).withColumn("rank", rank).drop("place", "part", "before")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: `page_id`, `url`, `text`.

    Reads `page_id`, `url` and the whole `html`; a null or empty page has an empty text. White space
    within a block becomes one space, and blocks are joined by an empty line. Character references
    are decoded. A page keeps all lines that its markup leaves open if its host has no other page, or only one that is nearly equal.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = materialize(
        pages.select("page_id", "url", "html").mapInArrow(_parse, f"page_id {kind}, url string, blocks array<string>, in_article array<boolean>")
    )
    is_open = F.exists("in_article", lambda sure: ~sure)
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[^:]*://", "")
    unsure = parsed.where(is_open).withColumn("host", F.regexp_extract(address, "^[^/?#]*", 0)).withColumn(
        "path", F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    )
    own = F.floor(F.col("rank") / BLOCK_PAGES)
    # The first and last page of a block are also sent to the next block as neighbours.
    near = F.array_distinct(F.array(own, F.floor((F.col("rank") - 1) / BLOCK_PAGES), F.floor((F.col("rank") + 1) / BLOCK_PAGES)))
    blocks = _ranked(unsure).withColumn("block", F.explode(near)).withColumn("own", F.col("block") == own)
    judged = blocks.groupBy("block").applyInArrow(_difference, f"page_id {kind}, url string, blocks array<string>")
    texts = parsed.where(~is_open).select("page_id", "url", "blocks").unionByName(judged)
    return texts.select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
