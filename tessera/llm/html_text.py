"""The main text of web pages, by their marks and by comparison with the nearest page of the same host.

Pages of one host repeat their menus and notices. All pages are put in order of host and path, and the lines that a page
has outside its marked article are aligned with those of the page next to it, by longest common subsequence. Shared lines
belong to the template and go. Where a page marks its article, that is its text; elsewhere it is what comparison leaves.
Only hashes of lines are sorted and compared, so a host of any size spreads over all tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.operators.numbering import number_rows
from tessera.session import materialize

#: Elements that continue the line they stand in. Every other element starts a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp script small span "
                   "strike strong style sub sup template time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text, or belongs to a form.
UNREAD = frozenset("head title script style noscript template form button select textarea iframe object svg math canvas audio video".split())
#: Elements around the article, and values of the role attribute that say the same.
FRAME = frozenset("nav header footer aside menu dialog".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Words in class and id that mark adverts, notices, menus and reader comments.
FRAME_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
                        "sponsor sponsored subscribe".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "menu nav ol p pre section table ul".split())

#: Elements that open another part of the page whatever their attributes.
MARKS = UNREAD | FRAME | {"article", "main"}
#: Elements whose contents are text up to their end tag.
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe", "noscript")}

OPEN, MAIN, ARTICLE, MARKED = 0, 1, 2, 3
#: Pages compared by one call, in order of their urls.
GROUP_PAGES = 64


TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[!?/][^>]*>)")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """The page as ``(text before a tag, '/' or '', lower-case name, attributes)``, read once from start to end.

    Comments and the contents of scripts and the like are left out, as is a tag that never ends.
    """
    at, last, quotes = 0, html.rfind(">") + 1, {q: html.rfind(q) for q in "\"'"}
    text_from = 0
    while (tag := TAG.search(html, at, last)) is not None:
        before, at = html[text_from:tag.start()], tag.end()
        if tag[1]:
            end = html.find("-->", tag.start() + 2)
            yield before, "", "", ""
            if end < 0:
                return
            text_from = at = end + 3
            continue
        name, attributes = (tag[3] or "").lower(), tag[4] or ""
        for quote in "\"'" if "=" in attributes else "":
            if attributes.count(quote) % 2 and quotes[quote] >= at:  # the tag ends after a quoted '>'
                end = html.find(">", html.find(quote, at), last)
                if end >= 0:
                    attributes, at = html[tag.start(4):end], end + 1
                break
        text_from = at
        yield before, tag[2] or "", name, attributes
        if name in RAW and not tag[2]:
            end = RAW[name].search(html, at)
            if end is None:
                return
            text_from = at = end.start()
    rest = html[text_from:]
    unfinished = re.search(r"<[a-zA-Z/!?]", rest)
    yield rest[:unfinished.start()] if unfinished else rest, "", "", ""


def _part_of(tag: str, attributes: str, part: int | None) -> int | None:
    """The part of the page that an element inside ``part`` opens; None for text that is not read."""
    if part is None or tag in UNREAD:
        return None
    if part == MARKED or tag in ("html", "body"):
        return part
    if attributes:
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        if "hidden" in given:
            return None
        role = given.get("role", "").lower()
        if FRAME_WORDS & set(re.split(r"[\s_-]+", f"{given.get('class', '')} {given.get('id', '')}".lower())) or role in FRAME_ROLES:
            return MARKED
        if role == "main":
            part = max(part, MAIN)
    if tag in FRAME and not (tag == "header" and part == ARTICLE):  # an article's header holds its headline
        return MARKED
    return ARTICLE if tag == "article" else max(part, MAIN) if tag == "main" else part


def page_lines(html: str) -> tuple[list[str], list[tuple[str, bool]]]:
    """The lines of a page's marked article, and all others with whether marks call them part of the frame."""
    lines: list[tuple[str, int]] = []
    pieces: list[str] = []
    stack: list[tuple[str, int | None]] = []
    opened: Counter[str] = Counter()
    part: int | None = OPEN

    def end_line() -> None:
        if pieces and part is not None:
            text = " ".join("".join(pieces).split())
            if text:
                lines.append((text, part))
            pieces.clear()

    def close(tag: str) -> int | None:
        while True:
            name, outside = stack.pop()
            opened[name] -= 1
            if name == tag:
                return outside
    for text, slash, tag, attributes in _tokens(html):
        if text and part is not None:
            pieces.append(unescape(text) if "&" in text else text)
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_line()
        if slash:
            if opened[tag]:
                outside = close(tag)
                if part not in (outside, None):
                    end_line()
                part = outside
            continue
        if opened["p"] and tag in ENDS_PARAGRAPH:
            part = close("p")
        if tag not in VOID:
            inside = _part_of(tag, attributes, part) if attributes or tag in MARKS else part
            if inside not in (part, None):
                end_line()
            stack.append((tag, part))
            opened[tag] += 1
            part = inside
    end_line()
    best = max((part for _, part in lines if part in (MAIN, ARTICLE)), default=None)
    return ([text for text, part in lines if part == best],
            [(text, part == MARKED) for text, part in lines if part != best])


def _last_row(rows: list[int], columns: dict[int, int], width: int) -> np.ndarray:
    """Lengths of the longest common subsequence of ``rows`` and each prefix of the columns, bit-parallel."""
    every = (1 << width) - 1
    state = every
    for value in rows:
        hit = state & columns.get(value, 0)
        state = ((state + hit) | (state - hit)) & every
    bits = np.unpackbits(np.frombuffer(state.to_bytes(width // 8 + 1, "little"), dtype=np.uint8), bitorder="little")[:width]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _positions(values: list[int]) -> dict[int, int]:
    places: dict[int, list[int]] = {}
    for place, value in enumerate(values):
        places.setdefault(value, []).append(place)
    out = {}
    for value, at in places.items():
        bits = np.zeros(at[-1] + 1, dtype=np.uint8)
        bits[at] = 1
        out[value] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    return out


def common_lines(a: list[int], b: list[int], at: int = 0) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, in memory that grows with their sum."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    head = list(range(at, at + start))
    a, b, at = a[start:], b[start:], at + start
    both = set(a) & set(b)
    if not both:
        return head
    b = [value for value in b if value in both]
    if len(a) == 1:
        return [*head, at]
    half = len(a) // 2
    before = _last_row(a[:half], _positions(b), len(b))
    after = _last_row(a[:half - 1 if half else None:-1], _positions(b[::-1]), len(b))[::-1]
    cut = int((before + after).argmax())
    return head + common_lines(a[:half], b[:cut], at) + common_lines(a[half:], b[cut:], at + half)


def _hashes(lines: list[str]) -> list[int]:
    return [xxh64_intdigest(line.encode("utf-8", "surrogatepass")) - 2**63 for line in lines]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page the hashes of the lines outside its article, and which of all its lines is longest."""
    for batch in batches:
        frames, longest = [], []
        for html in batch.column("html"):
            article, others = page_lines(html.as_py())
            frames.append(_hashes([text for text, _ in others]))
            longest.append(_hashes([max(article or [text for text, _ in others], key=len, default="")])[0])
        yield pa.record_batch([*(batch.column(name) for name in ("page_id", "row", "host", "path")),
                               pa.array(frames, pa.list_(pa.int64())), pa.array(longest, pa.int64())],
                              names=["page_id", "row", "host", "path", "frame", "longest"])


def _compare(group: pa.Table) -> pa.Table:
    """Align each page of a group with its neighbour in url order, the one with the longer common path first.

    A neighbour with the same longest line is a copy of the page, not another page of the template, and is passed over.
    """
    rows = group.sort_by("place").to_pylist()
    out = []
    for k, row in enumerate(rows):
        if not row["own"]:
            continue
        near = [other for other in (*rows[max(k - 1, 0):k], *rows[k + 1:k + 2])
                if other["host"] == row["host"] and other["longest"] != row["longest"]]
        near.sort(key=lambda other: -len(commonprefix([row["path"], other["path"]])))
        shared = common_lines(row["frame"], near[0]["frame"]) if near else []
        out.append((row["page_id"], row["row"], near[0]["page_id"] if near else None, shared))
    return pa.table([pa.array(column, kind) for column, kind in zip(
        zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
        names=["page_id", "row", "neighbour_id", "shared"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its article's text, or else its lines, null where marks call a line part of the frame."""
    for batch in batches:
        articles, lines = [], []
        for html in batch.column("html"):
            article, others = page_lines(html.as_py())
            articles.append(" ".join(article) if article else None)
            lines.append(None if article else [None if marked else text for text, marked in others])
        yield pa.record_batch([batch.column("page_id"), batch.column("row"), batch.column("url"),
                               _text_array(articles, pa.string()), _text_array(lines, pa.list_(pa.string()))],
                              names=["page_id", "row", "url", "article", "lines"])


def _text_array(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow array of texts. References to half characters become question marks."""
    def clean(value):
        return [clean(v) for v in value] if isinstance(value, list) else value and value.encode("utf-8", "replace").decode()
    try:
        return pa.array(values, kind)
    except UnicodeEncodeError:
        return pa.array([clean(value) for value in values], kind)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars, neighbour_id, shared_lines``.

    The text has no menus, headers, footers, sidebars, notices, adverts, forms, scripts or reader comments. Character
    references are decoded, white space is one space, and lines are joined by one space. ``neighbour_id`` is the page of the
    same host that it was compared with, null if it has none, and ``shared_lines`` the number of lines outside its marked
    article that both have.

    A null or empty page has the text ''. So has a page whose lines are all marked as frame. A page without a url, or alone
    on its host, is judged by its marks only. Repeated rows each get the same result. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.xxhash64("url", "html").alias("row"), "url", html.alias("html"))
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)://([^/?#]*)([^?#]*)", 2)
    outlines = materialize(rows.select("page_id", "row", F.lower(address).alias("host"), path.alias("path"), "html").mapInArrow(
        _outlines, "page_id bigint, row bigint, host string, path string, frame array<bigint>, longest bigint"), "page-outlines")
    placed = number_rows(outlines.where("host <> ''").dropDuplicates(["page_id", "row"]), ["host", "path", "page_id", "row"], "place", start=0)
    # The first and last page of a group are also sent to the group beside it, to be compared with.
    group = F.floor(F.col("place") / GROUP_PAGES)
    spread = placed.withColumn("side", F.explode(F.array(F.lit(0), F.lit(-1), F.lit(1)))).withColumn(
        "group", F.floor((F.col("place") + F.col("side")) / GROUP_PAGES)).where((F.col("side") == 0) | (F.col("group") != group))
    compared = spread.withColumn("own", F.col("side") == 0).groupBy("group").applyInArrow(
        _compare, "page_id bigint, row bigint, neighbour_id bigint, shared array<int>")
    texts = rows.select("page_id", "row", "url", "html").mapInArrow(
        _texts, "page_id bigint, row bigint, url string, article string, lines array<string>")
    joined = texts.join(compared.withColumnRenamed("page_id", "id").withColumnRenamed("row", "twin"),
                        F.col("page_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("twin")), "left")
    own = F.filter("lines", lambda line, k: ~F.coalesce(F.array_contains("shared", k), F.lit(False)))
    text = F.coalesce("article", F.array_join(own, " "), F.lit(""))
    return joined.select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"), "neighbour_id",
                         F.coalesce(F.size("shared"), F.lit(0)).cast("bigint").alias("shared_lines"))
