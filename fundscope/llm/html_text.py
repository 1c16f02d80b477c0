"""Main text of web pages, by differencing each page with the page of the nearest URL.

Pages are sorted by host and URL path, so each stands next to the page of its host whose path is nearest.
Copies of a page tell nothing about it, so the nearest page with other lines is taken.
Text lines of the two are aligned by their longest common subsequence. Lines that both share are the
site's furniture and are deleted. Two kinds of markup then decide what a comparison of two pages cannot:
text inside an article stays although the neighbour repeats it (copied articles, licence lines), and
elements named as navigation, advert, notice, form, comments and the like go although the neighbour
differs.

Pages are parsed where they are read, and only their packed lines are sorted. They are dealt in runs of
successive URLs that depend on the pages alone; the first page of a run also ends the run before. So a
page's text doesn't depend on the table's partitions.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import read_table

# Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot
th thead title tr ul""".split())
# Elements whose text never is part of an article.
FURNITURE = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template textarea".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - frozenset("body caption dd dt head html legend li optgroup option tbody td tfoot th thead title tr".split()) | {"li", "dd", "dt"}
# Start tags that end open elements of these names, unless one of the last names stands between.
ENDS_SIBLING = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot"), ("table",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
}
# Names in class, id or role of elements that aren't part of an article.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertisements promo promoted promotion sponsor sponsored".split())
FURNITURE_NAMES = ADVERT_NAMES | frozenset("""alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice notices notification notifications pagination popup
reactions recommended related replies respond search share sharing sidebar signup skip social subscribe toolbar widget widgets""".split())
# Parts that such a name may have beside it: "site-nav", "comment-list".
PLAIN_PARTS = frozenset("""area bar block bottom box container content global header inner item items left link links list main outer
page policy primary right secondary section site slot top unit wrap wrapper""".split())
# Larger alignments are halved until they fit, so that memory grows with the pages' length, not its square.
MAX_ALIGNED_CELLS = 4_000_000
# A run has about this many pages, more if there would be over ``MAX_RUNS`` of them.
RUN_PAGES, MAX_RUNS = 128, 10_000

_UNREAD = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

SITE, ARTICLE, REMOVED = 0, 1, 2


def _names_furniture(name: str, furniture: frozenset[str]) -> bool:
    parts = re.split("[-_]+", name)
    return not furniture.isdisjoint(parts) and all(part in FURNITURE_NAMES or part in PLAIN_PARTS for part in parts if part)


@lru_cache(maxsize=10_000)
def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article. Inline elements are text unless hidden or named as adverts."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    given = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or _HIDING_STYLE.search(given.get("style", "")):
        return True
    names = " ".join(given.get(key, "") for key in ("class", "id", "role")).split()
    return any(_names_furniture(name, FURNITURE_NAMES if tag in BLOCKS else ADVERT_NAMES) for name in names)


def _end_implied(stack: list[tuple[str, int]], tag: str) -> None:
    """Ends the elements that the start of ``tag`` ends without an end tag of their own."""
    ends = [ENDS_SIBLING[tag]] if tag in ENDS_SIBLING else []
    if tag in ENDS_PARAGRAPH:
        ends.append((("p",), ("button", "object", "table", "td", "th", "template")))
    for ended, bounds in ends:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at][0] in ended:
                del stack[at:]
                break
            if stack[at][0] in bounds:
                break


def _end(stack: list[tuple[str, int]], tag: str) -> None:
    """Ends the innermost open ``tag``; an inline one doesn't end the blocks inside it."""
    for at in range(len(stack) - 1, 0, -1):
        if stack[at][0] == tag:
            if tag in BLOCKS or tag in FURNITURE or not any(name in BLOCKS for name, _ in stack[at + 1:]):
                del stack[at:]
            else:
                del stack[at]
            return


def text_lines(page: str | None) -> list[tuple[str, int]]:
    """The page's lines of text in order, each marked as ARTICLE, SITE (elsewhere) or REMOVED (by its markup)."""
    source = _UNREAD.sub(" ", page or "")
    lines: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = [("", SITE)]
    held: tuple[list[str], list[str], list[str]] = ([], [], [])  # the open line's text by mark
    at = 0

    def close_line() -> None:
        for mark, parts in enumerate(held):
            if parts:
                line = " ".join(html.unescape("".join(parts)).split())
                if line:
                    lines.append((line, mark))
                parts.clear()

    for tag in _TAG.finditer(source):
        held[stack[-1][1]].append(source[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            held[stack[-1][1]].append(" ")
        if name in BLOCKS:
            close_line()
        if not name or name in VOID:
            continue
        if tag[1]:
            _end(stack, name)
            continue
        if name in BLOCKS:
            _end_implied(stack, name)
        if tag[3].endswith("/") and name not in BLOCKS and name not in FURNITURE:
            continue
        mark = stack[-1][1]
        if mark != REMOVED and _is_furniture(name, tag[3], mark == ARTICLE):
            mark = REMOVED
        elif mark == SITE and name in ("article", "main"):
            mark = ARTICLE
        stack.append((name, mark))
    held[stack[-1][1]].append(source[at:])
    close_line()
    return lines


def _lcs_rows(one: list[str], other: list[str]) -> Iterator[int]:
    """After each line of ``one``, the places in ``other`` (as bits) where the common subsequence doesn't grow."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)

    def mask(found: list[int]) -> int:
        bits = bytearray(len(other) // 8 + 1)
        for j in found:
            bits[j >> 3] |= 1 << (j & 7)
        return int.from_bytes(bits, "little")

    often = {line: mask(found) for line, found in places.items() if len(found) ** 2 >= len(other)}
    full = row = (1 << len(other)) - 1
    for line in one:
        if line in places:
            equal = row & (often[line] if line in often else mask(places[line]))
            row = (row + equal | row - equal) & full
        yield row


def _lcs_lengths(one: list[str], other: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``one`` and each start of ``other``."""
    row = (1 << len(other)) - 1
    for row in _lcs_rows(one, other):
        pass
    return [0, *accumulate(bit == "0" for bit in reversed(f"{row:0{len(other)}b}"))] if other else [0]


def _aligned(one: list[str], other: list[str]) -> Iterator[int]:
    """Places in ``one`` of a longest common subsequence."""
    if len(one) > 1 and len(one) * len(other) > MAX_ALIGNED_CELLS:
        half = len(one) // 2
        before, after = _lcs_lengths(one[:half], other), _lcs_lengths(one[:half - 1:-1], other[::-1])
        cut = max(range(len(other) + 1), key=lambda j: before[j] + after[-1 - j])
        yield from _aligned(one[:half], other[:cut])
        yield from (half + k for k in _aligned(one[half:], other[cut:]))
        return
    rows = list(_lcs_rows(one, other))
    i, j = len(one), len(other)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            j -= 1
            yield i


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of the two lists."""
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end] == other[-1 - end]:
        end += 1
    common = set(one[start:len(one) - end]) & set(other[start:len(other) - end])
    a = [k for k in range(start, len(one) - end) if one[k] in common]
    b = [line for line in other[start:len(other) - end] if line in common]
    return {*range(start), *range(len(one) - end, len(one)), *(a[k] for k in _aligned([one[k] for k in a], b))}


def main_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """The page's lines without those shared with the neighbour or removed by markup; an article's lines stay."""
    one, other = ([line for line in side or [] if line[1] != ARTICLE] for side in (lines, neighbour))
    shared = shared_lines([line for line, _ in one], [line for line, _ in other])
    deleted = {id(line) for k, line in enumerate(one) if k in shared}
    return "\n".join(line[0] for line in lines
                     if line[1] == ARTICLE or line[1] == SITE and id(line) not in deleted)


def _packed(lines: list[tuple[str, int]], pack) -> bytes:
    return pack("\n".join(f"{mark}{line}" for line, mark in lines).encode("utf-8", "surrogatepass"))


def _unpacked(packed: bytes, unpack) -> list[tuple[str, int]]:
    return [(line[1:], int(line[0])) for line in unpack(packed).decode("utf-8", "surrogatepass").split("\n") if line]


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: one line per block, empty if there is no main text.

    References are decoded and white space inside a block is one space. A null page is empty. An article's
    lines are text, and so are all others that neither the neighbour shares nor the markup names as
    furniture. Pages without URL or neighbour are judged by markup alone, and so are those among whole runs
    of copies. Page ids are numbers or texts; repeated rows give a row each.
    """
    kinds = [pages.schema[name].dataType.simpleString() for name in (page_id, url)]
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[^:/?#]*://([^/?#]*)", 1))
    place = F.concat(host, F.regexp_extract(address, r"^[^:/?#]*://[^/?#]*([^?#]*)", 1))
    sited = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page"), place.alias("place"))
    every = max(sited.count() // MAX_RUNS, RUN_PAGES)
    starts = (F.pmod(F.xxhash64("place", "page_id"), F.lit(every)) == 0) & (F.col("place") != "")
    order = lambda where, key: (where, key is not None, key)
    firsts = sorted({order(row.place, row.page_id) for row in sited.where(starts).select("place", "page_id").collect()})
    places = {first: k for k, first in enumerate(firsts)}
    columns = ["run", "follows", "place", "page_id", "url", "lines"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = []
            for key, link, source, where in zip(*(column.to_pylist() for column in batch.columns)):
                lines = _packed(text_lines(source), pack)
                at = order(where, key)
                # Pages without a host have no neighbour and may go anywhere.
                run = bisect_right(firsts, at) if where else -1 - crc32(repr(key).encode()) % MAX_RUNS
                rows.append((run, False, where, key, link, lines))
                if at in places:
                    rows.append((places[at], True, where, key, link, lines))
            types = (pa.int32(), pa.bool_(), pa.string(), batch.schema.field(0).type, batch.schema.field(1).type, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        site = lines = before = None  # the run and host, the latest page's lines, and the last ones before that differ
        waiting = []  # pages of a host's first lines are compared with the next page that differs
        types = None

        def result(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, types)], ["page_id", "url", "text"])

        for batch in batches:
            types = types or [batch.schema.field(3).type, batch.schema.field(4).type, pa.string()]
            done = []
            for run, follows, where, key, link, packed in zip(*(column.to_pylist() for column in batch.columns)):
                found, here = _unpacked(packed, unpack), (run, where.split("/")[0])
                if not here[1] or here != site:
                    done += [(*page, main_text(lines, None)) for page in waiting]
                    waiting, before = [], None
                elif found != lines:
                    done += [(*page, main_text(lines, found)) for page in waiting]
                    waiting, before = [], lines
                site, lines = here, found
                if follows:
                    continue
                if before is None:
                    waiting.append((key, link))
                else:
                    done.append((key, link, main_text(lines, before)))
            yield result(done)
        if waiting:
            yield result([(*page, main_text(lines, None)) for page in waiting])

    dealt = sited.mapInArrow(deal, f"run int, follows boolean, place string, page_id {kinds[0]}, url {kinds[1]}, lines binary")
    return (dealt.repartition("run").sortWithinPartitions("run", "follows", "place", "page_id")
            .mapInArrow(compare, f"page_id {kinds[0]}, url {kinds[1]}, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every landed web page, with its length in characters."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
