"""Main text of web pages: markup roles, and differences to the nearest page of the host.

Menus, notices and footers come back on page after page.  Each page is paired
with the page of the same host whose path is nearest in sorted order, their text
lines are aligned by longest common subsequence, and shared lines are deleted.

Every page takes part with its menus, notices and footers, also one that marks an
article.  Only plain article text stays out: it is content even if another page
repeats it (a quotation, a second copy).  Markup then removes the furniture that
no other page shares, such as adverts.  So differencing decides the lines that
the markup leaves open: all text of a page without an article, and the parts of
an article whose names hint at furniture.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.corpus import read, saved, set_aside, sized

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
ROLE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
SPACED = frozenset(("br", "td", "th", "img"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = frozenset(("article", "main"))
CODE = frozenset(("pre",))  # classes in a listing name parts of the code, such as its comments
ROOTS = frozenset(("html", "head", "body"))
NESTED = (BLOCKS | frozenset("td th caption button select option optgroup".split())) - ROOTS - VOID
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
CELLS = frozenset(("table", "caption", "td", "th"))  # end tags inside don't close what is open around them
# Elements that may be left open: a start tag closes those in the first set, up to one in the second.
SIBLINGS = {
    **dict.fromkeys(BLOCKS - ROOTS - TABLE_PARTS | {"table"}, (frozenset("p"), CELLS | CONTENT | {"button"})),
    "li": (frozenset(("li", "p")), CELLS | CONTENT | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd", "p")), CELLS | CONTENT | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th", "caption")), frozenset(("table", "tr")))),
    "tr": (frozenset(("tr", "caption")), frozenset(("table",))),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset(("thead", "tbody", "tfoot", "tr", "caption")), frozenset(("table",)))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
}
FURNITURE = frozenset("aside button dialog fieldset footer form menu nav select".split())
FURNITURE_ROLES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
# Words that only say what shape a piece of furniture has, as in ``share-buttons``.
SHAPES = frozenset(
    "area banner bar block box button buttons container content form icons inner item items label link links list outer panel "
    "post posts section slot top bottom left right unit wrap wrapper".split())
# What markup says of a line.  Hinted ones stand in a part of an article with a name like ``related-topics``.
FURNISHED, OUTSIDE, HINTED, ARTICLE = range(4)
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 section".split())  # their ids name the topic, as in ``related-work``


def is_furniture(tag: str, attributes: str, in_content: bool) -> bool:
    """Whether an element is no part of the main text, by its name, class, role or id.

    Outside an article one word of a class is enough (``site-nav``).  Inside,
    the whole class has to speak of furniture, since articles have topics.
    """
    if tag in FURNITURE or (tag == "header" and not in_content):
        return True
    if tag in ROOTS or tag in CONTENT or "=" not in attributes:
        return False
    found = [(name.lower(), "".join(value).lower()) for name, *value in ROLE.findall(attributes)]
    if tag in ANCHORED or any(name == "class" and "section" in value.split() for name, value in found):
        found = [(name, value) for name, value in found if name != "id"]
    for _, value in found:
        for token in value.split():
            words = set(re.split(r"[^a-z]+", token)) - {""}
            if not FURNITURE_ROLES.isdisjoint(words) and (not in_content or words <= FURNITURE_ROLES | SHAPES):
                return True
    return False


class OpenElements:
    """Names of the open elements, outermost first, with the places of each name."""

    def __init__(self):
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}

    def __len__(self) -> int:
        return len(self.names)

    def open(self, name: str) -> None:
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)

    def close_from(self, place: int) -> None:
        while len(self.names) > place:
            self.places[self.names.pop()].pop()

    def holds(self, names: frozenset[str]) -> bool:
        return self.innermost(names) >= 0

    def innermost(self, names: frozenset[str]) -> int:
        """Place of the innermost open element of these names; -1 if there is none."""
        return max((held[-1] for name in names if (held := self.places.get(name))), default=-1)

    def closed_by_start(self, closed: frozenset[str], borders: frozenset[str]) -> int:
        """Place of the outermost element among ``closed`` inside the innermost of ``borders``; the end if there is none."""
        border = self.innermost(borders)
        return min((held[k] for name in closed if (held := self.places.get(name)) and (k := bisect_right(held, border)) < len(held)),
                   default=len(self.names))

    def closed_by_end(self, tag: str, furniture: int) -> int:
        """Place of the element that an end tag closes, with all inside it; the end if there is none.

        A stray end tag doesn't close a table cell or an article around it, nor an
        inline one the furniture that it stands in.
        """
        borders = frozenset() if tag in CONTENT else frozenset(("table",)) if tag in TABLE_PARTS else CELLS | CONTENT
        place = self.innermost(frozenset((tag,)))
        least = max(self.innermost(borders), 0 if tag in NESTED else furniture, 0)
        return place if place >= least else len(self.names)


def page_lines(source: str, shared: Collection[int] = ()) -> tuple[list[str], bool]:
    """Text blocks of the main text, and whether they come from an article.

    If the page marks an article, only its blocks count.  ``shared`` are the
    places of lines to delete, counted among those that markup leaves open.
    """
    return main_lines(split_lines(source), shared)


def main_lines(lines: list[tuple[int, str]], shared: Collection[int] = ()) -> tuple[list[str], bool]:
    """``page_lines`` of the lines from ``split_lines``."""
    marked = any(role >= HINTED for role, _ in lines)
    gone = {k for at, k in enumerate(left_open(lines)) if at in shared}
    return [text for k, (role, text) in enumerate(lines)
            if k not in gone and role >= (HINTED if marked else OUTSIDE)], marked


def left_open(lines: list[tuple[int, str]]) -> list[int]:
    """Places of the lines that markup takes neither for furniture nor for plain article text."""
    return [k for k, (role, _) in enumerate(lines) if role in (OUTSIDE, HINTED)]


def split_lines(source: str) -> list[tuple[int, str]]:
    """All text blocks in page order, each with what markup says of it."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    opened = OpenElements()  # without inline ones outside of furniture
    furniture = -1  # place of the outermost piece of furniture among them
    hinted = -1  # place of the outermost part of an article that may be furniture
    begun = False  # whether there was text outside of furniture
    at = 0

    def close_line() -> None:
        nonlocal begun
        text = " ".join("".join(parts).split())
        if text:
            role = (FURNISHED if furniture >= 0 else OUTSIDE if not opened.holds(CONTENT)
                    else HINTED if hinted >= 0 else ARTICLE)
            lines.append((role, text))
            begun = begun or role != FURNISHED
        parts.clear()

    def wraps_page(tag: str) -> bool:
        """Whether a form begins before all else, as where a server renders the whole page inside one."""
        return tag == "form" and not opened and not begun and not "".join(parts).strip()

    for markup in MARKUP.finditer(source):
        if at < markup.start():
            parts.append(html.unescape(source[at:markup.start()]))
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        closing = bool(markup[2])
        if tag in SPACED:
            parts.append(" ")
        if tag in BLOCKS:
            close_line()
        if closing:
            place = opened.closed_by_end(tag, furniture)
        else:
            place = opened.closed_by_start(*SIBLINGS[tag]) if tag in SIBLINGS else len(opened)
        if place < len(opened):
            if place <= furniture:
                close_line()
            opened.close_from(place)
            if place <= hinted:
                hinted = -1
            if place <= furniture:
                furniture = -1
                if tag in SPACED:
                    parts.append(" ")
        if closing or tag in VOID:
            continue
        if furniture >= 0 and tag in CONTENT and opened.names[furniture] == "form":
            furniture = -1  # the form wraps the article
        if furniture >= 0:
            if (tag in NESTED or tag == opened.names[furniture]) and not markup[4].endswith("/"):
                opened.open(tag)
        elif wraps_page(tag) or (tag not in NESTED and opened.holds(CODE)):
            if tag in NESTED:
                opened.open(tag)
        elif is_furniture(tag, markup[4], opened.holds(CONTENT)):
            close_line()
            furniture = len(opened)
            opened.open(tag)
        elif tag in NESTED:
            if hinted < 0 and tag in BLOCKS and tag != "header" and opened.holds(CONTENT) and is_furniture(tag, markup[4], False):
                hinted = len(opened)
            opened.open(tag)
    parts.append(html.unescape(source[at:]))
    close_line()
    return lines


def common_lines(page: list[int], other: list[int]) -> list[int]:
    """Positions in ``page`` of a longest common subsequence of both lists of line hashes.

    Bit j of a row is 0 where the subsequence with the first lines of ``other``
    grows at line j.  One addition works out the row of the next line of ``page``,
    so lists of equal lines take no longer than others.
    """
    places: dict[int, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    whole = (1 << len(other)) - 1
    rows = [whole]
    for line in page:
        matched = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + matched | rows[-1] - matched) & whole)
    shared, at, k = [], len(page), len(other)
    while at and k:
        if rows[at] >> (k - 1) & 1:
            k -= 1
        elif not rows[at - 1] >> (k - 1) & 1:
            at -= 1
        else:
            at, k = at - 1, k - 1
            shared.append(at)
    return shared[::-1]


COMPARED = T.StructType([T.StructField("content", T.LongType()), T.StructField("lines", T.ArrayType(T.LongType())),
                         T.StructField("open", T.ArrayType(T.IntegerType()))])


@F.arrow_udf(COMPARED)
def compared_lines(pages: pa.Array) -> pa.Array:
    """Hashes of each page's main text and of its lines but for plain article text, and which of these markup leaves open."""
    out = []
    for page in pages.to_pylist():
        lines = split_lines(page or "")
        text, marked = main_lines(lines)
        lines = [line for line in lines if line[0] != ARTICLE]
        out.append({"content": xxhash.xxh3_64_intdigest("\n".join(text), seed=marked) >> 1,
                    "lines": [xxhash.xxh3_64_intdigest(line) >> 1 for _, line in lines], "open": left_open(lines)})
    return pa.array(out, pa.struct([("content", pa.int64()), ("lines", pa.list_(pa.int64())), ("open", pa.list_(pa.int32()))]))


def _common_prefix(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def shared_lines(paths: pa.Array, lines: pa.Array, left: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """Lines shared with the nearer of two neighbours: the one whose path agrees for longer, else the first.

    They are counted among the lines that markup leaves open (``left``).
    """
    out = []
    for path, own, undecided, *near in zip(*(column.to_pylist() for column in (paths, lines, left, before, after))):
        near = [page for page in near if page]
        nearest = max(near, key=lambda page: _common_prefix(path, page["path"]), default=None)
        shared = set(common_lines(own, nearest["lines"]) if nearest else ())
        out.append([at for at, k in enumerate(undecided) if k in shared])
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.StringType())
def remaining_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, shared in batches:
        yield pa.array(["\n".join(page_lines(page or "", frozenset(gone or ()))[0])
                        for page, gone in zip(pages.to_pylist(), shared.to_pylist())], pa.string())


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """``page, shared``: which lines pages (``page, url, html``) share with their nearest page, of those left open by markup.

    Pages of a host with the same main text count as one, so that a page is never
    compared with its own copy.  They are put in order of host and path by
    ranges, so a host of any size is split over many tasks.  A page at the
    border of a range finds its neighbour among the ranges' first and last pages.
    """
    url = F.coalesce("url", F.lit(""))
    slim = saved(pages.select(
        "page", F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        compared_lines("html").alias("found")).select("page", "host", "path", "found.*"), "lines").where(F.size("lines") > 0)
    slim = slim.withColumn("copies", F.xxhash64("host", "content"))
    entry = F.struct("path", "page", "lines")
    distinct = (slim.groupBy("host", "copies").agg(F.min(F.struct("path", "page", "lines", "open")).alias("least"))
                .select("host", "copies", "least.*"))
    ranged = saved(distinct.repartitionByRange("host", "path", "page").withColumn("range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("host", "range").orderBy("path", "page")
    borders = ranged.groupBy("host", "range").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    along = Window.partitionBy("host").orderBy("range")  # one row for each range of a host
    borders = borders.select("host", "range", F.lag("last").over(along).alias("before_range"),
                             F.lead("first").over(along).alias("after_range"))
    paired = (ranged.withColumns({"before": F.lag(entry).over(inside), "after": F.lead(entry).over(inside)})
              .join(saved(borders, "borders"), ["host", "range"])
              .select("copies", "path", "lines", "open", F.coalesce("before", "before_range").alias("before"),
                      F.coalesce("after", "after_range").alias("after")))
    shared = saved(paired.select("copies", shared_lines("path", "lines", "open", "before", "after").alias("shared")), "copies")
    return (slim.select("page", "copies").join(sized(shared.where(F.size("shared") > 0)), "copies")
            .select("page", "shared").dropDuplicates(["page"]))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of every page, to ``pages (url, html)``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by line feeds.  A null or empty
    page, or one without main text, has an empty text.  Pages without a URL form
    one host.  Repeated pages get the same text.  An existing column ``text`` is
    replaced; all others are kept as they are.
    """
    shared = saved(find_shared_lines(pages.select(F.xxhash64("url", "html").alias("page"), "url", "html")), "shared")
    aside, restored = set_aside(pages, (), ("text",))
    page = F.xxhash64(restored["url"], restored["html"])
    return (aside.withColumn("page", page).join(sized(shared), "page", "left")
            .select(*restored.values(), remaining_text(restored["html"], "shared").alias("text")))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
