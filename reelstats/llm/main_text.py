"""Main text of web pages, by the template that pages of one host share.

A page is read as slots, the elements that hold text, and as the texts in them. Both are tokens. Those
with equal occurrence vectors over a host's pages form a class, and a class that has slots is a part of
the host's template: its texts are the same wherever its slots are. A token names the elements around
it, so classes nest as elements do, and its number among equal ones, which keeps their order.

The slots are then chosen by what the host's pages hold there. The one with most text of its own, links
aside, is the article, with all inside it. Other slots belong to it if they hold headings or paragraphs
that change from page to page. What lists of links, boxes of loose text and texts of the template hold
is left out. Names that authors give to elements decide alone only where a host has too few pages;
elsewhere they can only take a menu or a comment out of what has been chosen.

An occurrence vector is as long as the host has pages, so it is compared by the sum of the pages' hashes.
"""

from __future__ import annotations

import dataclasses
import hashlib
import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|(?:[^<]|<(?![a-zA-Z/!?]))+|<",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements without an end tag
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not begin a new block of text
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements that end an open one of their group: a new paragraph, for one, ends the last
CLOSED_BY = {
    "p": frozenset(
        "p div article section h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre form header footer nav aside hr".split()
    ),
    "li": frozenset(["li"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option"]),
}
# Elements whose text is no text of the page
UNREAD = frozenset("head title form button select textarea menu dialog object canvas audio video".split())
# Elements that hold no part of an article
ASIDE = frozenset("nav header footer aside".split())
# Elements of running text, which belong to the slot around them
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that mark menus, notices, adverts, forms and readers' comments
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|footer|side-?bar|"
    r"aside|complementary|contentinfo|search|comments?|commentlist|respond|replies|disqus|cookies?|consent|notice|"
    r"popup|modal|overlay|newsletter|subscri\w+|signup|login|share|sharing|social|related|recommended|widget|"
    r"copyright|pagination|pager|toolbar|skip-?link)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names by which authors mark the article itself
ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:main|articlebody|article-?body|post-?content|entry-?content)(?:$|[\s_-])", re.I)
# An element of this name is a reader's comment, even if it is an <article>
COMMENT_NAME = re.compile(r"(?:^|\s)comment(?:-?body)?(?:$|\s)", re.IGNORECASE)

TEMPLATE_PAGES = 3  # fewer pages with the same token do not show a template


@dataclasses.dataclass
class Block:
    """Text between two block elements."""

    text: str
    linked: int  # characters inside links
    token: int  # hash of the text, its slot and its number among equal ones
    slot: int  # hash of the elements around the text and whether it is running text
    places: list[int]  # hashes of the elements around it, from the outermost
    running: bool  # in a paragraph, heading or list
    heading: bool
    marked: bool  # inside an element that authors mark as the article
    aside: bool  # inside one that they mark as something else


@dataclasses.dataclass
class _Element:
    """An open element."""

    tag: str
    place: int
    unread: bool
    marked: bool
    aside: bool
    children: dict[str, int] = dataclasses.field(default_factory=dict)


def _token(*parts: object) -> int:
    data = "\t".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def read_blocks(source: str | None) -> list[Block]:
    """The text blocks of a page."""
    blocks: list[Block] = []
    opened = [_Element("", 0, False, False, False)]
    repeats: dict[int, int] = {}
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            outer = [element for element in opened if element.tag not in INLINE]
            running = outer[-1].tag in RUNNING
            places = list(dict.fromkeys(element.place for element in outer))
            slot = _token("slot", places[-1], running)
            token = _token("text", slot, words)
            repeats[token] = repeats.get(token, 0) + 1
            blocks.append(
                Block(
                    words,
                    min(linked, len(words)),
                    _token(token, repeats[token]),
                    slot,
                    places,
                    running,
                    any(element.tag in HEADINGS for element in outer),
                    any(element.marked for element in outer),
                    any(element.aside for element in outer),
                )
            )
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(element.tag not in INLINE for element in opened[depth:]):
            flush()
        del opened[depth:]

    for match in _MARKUP.finditer(source or ""):
        tag = match[3]
        if tag is None:
            piece = match[0]
            if not opened[-1].unread and not (piece[0] == "<" and len(piece) > 1 and piece[1] in "!?sStTnNiI"):
                words = html.unescape(piece)
                text.append(words)
                linked += len(words) if any(element.tag == "a" for element in opened) else 0
            continue
        tag = tag.lower()
        if match[2]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag == "br":
            text.append(" ")
        if tag in VOID:
            continue
        for depth in range(len(opened) - 1, 0, -1):
            if tag in CLOSED_BY.get(opened[depth].tag, ()):
                close(depth)
                break
            if opened[depth].tag not in INLINE and opened[depth].tag not in CLOSED_BY:
                break
        if tag not in INLINE:
            flush()
        found = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(match[4])}
        name = " ".join(found.values())
        marked = tag in ("article", "main") or ARTICLE_NAME.search(name) is not None
        aside = (
            tag in ASIDE or COMMENT_NAME.search(name) is not None or (not marked and ASIDE_NAME.search(name) is not None)
        )
        outer = opened[-1]
        place = outer.place
        if tag not in INLINE and tag not in RUNNING and tag not in ("html", "body"):
            # Many sites put a page's number into a class
            label = tag + " " + re.sub(r"\d+", "", found.get("class", ""))
            outer.children[label] = outer.children.get(label, 0) + 1
            place = _token("place", place, label, outer.children[label])
        opened.append(_Element(tag, place, outer.unread or tag in UNREAD or (aside and tag in INLINE), marked, aside))
    close(1)
    flush()
    return blocks


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for every page and token; those of slots have the characters outside and inside links."""
    for batch in batches:
        rows = []
        for page, host, source in zip(batch["page"], batch["host"], batch["html"]):
            slots: dict[int, list[int]] = {}
            for block in read_blocks(source):
                sizes = slots.setdefault(block.slot, [0, 0])
                sizes[0] += len(block.text) - block.linked
                sizes[1] += block.linked
                rows.append((page, host, block.token, False, 0, 0))
            rows += [(page, host, slot, True, own, linked) for slot, (own, linked) in slots.items()]
        yield pd.DataFrame(rows, columns=["page", "host", "token", "slot", "own", "linked"])


def page_templates(pages: DataFrame) -> DataFrame:
    """What each page has of its host's template: (page, template), a list of tokens.

    ``pages`` has the columns page and host, both hashes, and html. A token has its hash, whether it is
    a slot or a text, and for slots the mean characters outside and inside links over the host's pages.
    Pages without any such token have no row.
    """
    tokens = pages.mapInPandas(_tokens, "page long, host long, token long, slot boolean, own long, linked long")
    occurrences = tokens.groupBy("host", "token", "slot").agg(
        F.sum(F.col("page").cast("decimal(20,0)")).alias("vector"),
        F.count(F.lit(1)).alias("pages"),
        F.avg("own").alias("own"),
        F.avg("linked").alias("linked"),
    )
    # A class is no larger than a page, since each of its pages has all of it
    template = (
        occurrences.where(F.col("pages") >= TEMPLATE_PAGES)
        .groupBy("host", "vector", "pages")
        .agg(F.bool_or("slot").alias("framed"), F.collect_list(F.struct("token", "slot", "own", "linked")).alias("tokens"))
        .where("framed")
        .select("host", F.inline("tokens"))
    )
    found = tokens.select("page", "host", "token").join(template, ["host", "token"])
    return found.groupBy("page").agg(F.collect_set(F.struct("token", "slot", "own", "linked")).alias("template"))


def choose_blocks(blocks: list[Block], template: Iterable[tuple[int, bool, float, float]]) -> list[Block]:
    """The blocks in those slots of the template that hold the article."""
    slots: dict[int, tuple[float, float]] = {}
    fixed: set[int] = set()
    for token, slot, own, linked in template:
        if slot:
            slots[token] = (own, linked)
        else:
            fixed.add(token)
    held = {block.slot: block for block in blocks if block.slot in slots}
    if not held:
        return blocks
    repeated = dict.fromkeys(held, 0)
    for block in blocks:
        if block.token in fixed and block.slot in held:
            repeated[block.slot] += len(block.text) - block.linked
    main = max(held, key=lambda slot: (slots[slot][0] - repeated[slot], slots[slot][0]))
    around = held[main].places
    # Paragraphs may be boxes of their own, side by side in the article
    article = around[-1] if held[main].running or len(around) < 3 else around[-2]
    inside = [article in block.places for block in blocks]
    # Pages that share most of their article are copies of it, not a template filled in several times
    size = sum(len(block.text) for block, within in zip(blocks, inside) if within)
    copies = 2 * sum(len(block.text) for block, within in zip(blocks, inside) if within and block.token in fixed) > size

    def belongs(block: Block, within: bool) -> bool:
        own, linked = slots.get(block.slot, (1, 0))
        if within and (copies or block.heading):
            return True
        return block.token not in fixed and own >= linked and (within or block.running)

    return [block for block, within in zip(blocks, inside) if belongs(block, within)]


def main_text(source: str | None, template: Iterable[tuple[int, bool, float, float]] = ()) -> str:
    """The text of the article: what ``template`` leaves of the page, less what authors mark as something else."""
    blocks = [block for block in choose_blocks(read_blocks(source), template) if not block.aside]
    return " ".join(block.text for block in [block for block in blocks if block.marked] or blocks)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The article of every page: (id, url, text).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments are left out, by the template of the page's host and by their names.
    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order.

    A null or empty page has an empty text. Pages without a host in their url are taken as one
    host's. Rows that repeat a page are extracted each. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.xxhash64(id_col, url_col, html_col).alias("page"),
        F.xxhash64(host).alias("host"),
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
    )
    with_template = rows.join(page_templates(rows.select("page", "host", "html")), "page", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                main_text(source, () if template is None else [tuple(token.values()) for token in template])
                for source, template in zip(batch["html"], batch["template"])
            ]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    found = with_template.select("id", "url", "html", "template").mapInPandas(extract, "id long, url string, text string")
    return found.toDF(id_col, url_col, "text")
