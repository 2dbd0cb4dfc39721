"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes a line. In an article
long lines stand together, while menus, notices and footers are short lines or
lone ones. The text lengths of neighbouring lines are summed in a sliding
window; where the sum surges above a threshold the main text begins, and it
ends where the sum dives to nothing. All text between is kept.

Elements that name themselves as something else than the article (navigation,
adverts, forms, comments) are taken out first, so they never part an article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm.corpus import read_corpus

# elements that end the line before and after them
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead title tr ul".split()
)
# elements whose content is code, not text
CODE = set("script style noscript template svg math iframe object canvas textarea".split())
# elements that never belong to an article
ASIDE = set("nav header footer aside form menu dialog head title button select".split())
BODIES = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# whole names in class, id or role that mark an element as no part of the article
COMMENT_NAMES = re.compile(r"(?<!\S)(?:comments?|comments?-(?:area|list|section)|disqus(?:_thread)?|replies|respond)(?!\S)", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?<!\S)(?:header|masthead)(?!\S)", re.IGNORECASE)
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|menu|nav|navbar"
    r"|navigation|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*"
    r"|subscribe|toolbar|widget|ad-(?:banner|container|slot|unit)|cookie-(?:banner|bar|consent|notice)|newsletter-signup"
    r"|related-(?:articles|links|posts|stories)|(?:share|social)-(?:buttons|icons|links)|site-(?:footer|header|navigation))(?!\S)",
    re.IGNORECASE,
)
# a quote opens an attribute's value only right after the equals sign
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

WINDOW = 3  # lines summed
SURGE = 40  # characters in a window where main text begins


class _Place(NamedTuple):
    """Numbers of the elements around a line, 0 for none."""

    asides: tuple[int, ...] = ()  # all that are set aside
    body: int = 0  # outermost article or main element
    article: int = 0  # outermost article that may be the page's own
    foreign: bool = False  # whether articles in here are teasers or comments


def _enter(name: str, rest: str, number: int, place: _Place) -> _Place:
    """The place inside a new element."""
    if name in ("html", "body"):
        return place
    names = " ".join(filter(None, (value for found in NAMES.finditer(rest) for value in found.groups())))
    comments, in_header = COMMENT_NAMES.search(names), name == "header" or HEADER_NAMES.search(names)
    if name in BODIES:
        article = place.article or (number if name == "article" and not place.foreign else 0)
        return place._replace(body=place.body or number, article=article)
    by_name = comments or ASIDE_NAMES.search(names)
    if by_name or (name in ASIDE and name != "header") or (in_header and not place.body):
        foreign = place.foreign or bool(comments) or name in ASIDE - {"form"}
        return place._replace(asides=(*place.asides, number), foreign=foreign)
    return place


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """The lines of a page that may belong to the article, in order.

    Each has its text, whether that is more than links, and the number of the
    outermost article or main element around it (0: none).

    Character references are decoded, white space becomes single blanks, and
    empty lines are left out. An element left open ends with the element that
    holds it. What is set aside counts all the same if the main element or the
    longest article lies in it; articles in comments and sidebars are not meant.
    """
    lines: list[tuple[str, bool, _Place]] = []
    parts: list[str] = []
    opened: list[tuple[str, _Place]] = []  # names of open blocks, and the place inside
    around: dict[int, tuple[int, ...]] = {}  # what is set aside around each article
    freed: set[int] = set()
    number = at = 0
    in_link = plain = False

    def add(text: str) -> None:
        nonlocal plain
        parts.append(text)
        plain = plain or not (in_link or text.isspace() or not text)

    def place() -> _Place:
        return opened[-1][1] if opened else _Place()

    def end_line() -> None:
        nonlocal plain
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, plain, place()))
        parts.clear()
        plain = False

    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name in CODE and not found["close"]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = at if found["rest"].endswith("/") else end.end() if end else len(page)
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not found["close"]
        elif found["close"]:
            if any(name == open_name for open_name, _ in opened):
                end_line()
                while opened:
                    if opened.pop()[0] == name:
                        break
            elif name in BLOCKS:
                end_line()
        elif name in BLOCKS or name in ASIDE:
            end_line()
            if name == "p" and opened and opened[-1][0] == "p":
                opened.pop()
            if name not in VOID and not found["rest"].endswith("/"):
                number += 1
                inside = _enter(name, found["rest"], number, place())
                opened.append((name, inside))
                if name == "main":
                    freed.update(inside.asides)
                elif inside.article == number:
                    around[number] = inside.asides
    add(page[at:])
    end_line()
    articles: Counter[int] = Counter()
    for text, _, where in lines:
        articles[where.article] += len(text)
    if around:
        freed.update(around[max(around, key=articles.__getitem__)])
    return [(text, plain, where.body) for text, plain, where in lines if freed.issuperset(where.asides)]


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The main text of a page, its blocks parted by an empty line; empty if it has none.

    A stretch reaches from the lines of text that lead up to a surge to the next
    dive, and all stretches stay. An article or main element with any of these is kept
    from its first line of text to its last. Lines of links alone count as
    empty, but stay within what is kept. A page whose lines never surge keeps
    all lines that may belong to an article.
    """
    lines = page_lines(page or "")
    sizes = [len(text) if plain else 0 for text, plain, _ in lines]
    sums = [sum(sizes[i : i + window]) for i in range(len(sizes))]
    kept, i = set(), 0
    while i < len(lines):
        if sums[i] >= surge and sizes[i]:
            start = i
            while start and sizes[start - 1]:
                start -= 1
            while i < len(lines) and sums[i]:
                i += 1
            kept.update(range(start, i))
        else:
            i += 1
    kept = kept or set(range(len(lines)))
    for body in {lines[i][2] for i in kept if sizes[i]} - {0}:
        own = [i for i, line in enumerate(lines) if line[2] == body and sizes[i]]
        kept.update(range(own[0], own[-1] + 1))
    return "\n\n".join(lines[i][0] for i in sorted(kept))


def extract_pages(pages: DataFrame, page: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each whole page; null counts as empty.

    An existing column ``text`` is replaced; all others but ``page`` stay.
    """
    rest = [c for c in pages.columns if c not in (page, "text")]
    schema = pages.select(*[F.col(f"`{c}`") for c in rest]).schema.add("text", "string")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(value.as_py()) for value in batch.column(page)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), texts], names=[*rest, "text"])

    return pages.mapInArrow(extracted, schema)


def pages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in characters."""
    found = extract_pages(read_corpus(spark, folder, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
