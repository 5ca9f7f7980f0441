"""Main text of web pages, by what neighbouring pages share and by their markup.

Markup that names its purpose, such as menus, adverts and forms, goes first. Then every page is paired with its
neighbours in the order of URL paths on the same host. A longest common subsequence aligns the lines of both, and the
shared lines, which belong to the site's template, are deleted. Articles of a site may share passages too, so where a page
has an ``article`` or ``main`` element, the markup has the last word: what is inside stays, and the rest goes.

Null and empty pages give an empty text. A page whose host has no other page keeps all its lines, as does one without
a URL. Fetches of one URL are one page here, and pages with equal lines are no neighbours of each other, or they would
delete each other's text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""",
    re.S,
)
_MAIN = {"article", "main"}
# Elements whose content is never text of the page, and those whose content isn't markup either.
_RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "title"}
_DROPPED = _RAW | {
    "nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "svg", "canvas", "object", "head",
}
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that may lack a closing tag: the tags that begin what follows them, the parents whose end is theirs too, and
# the elements inside which such tags belong to others.
_CELL = ({"td", "th", "tr", "tbody", "tfoot"}, {"tr", "tbody", "thead", "tfoot", "table"}, {"table"})
_OPEN_ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}, {"dl"}),
    "td": _CELL, "th": _CELL, "tr": ({"tr", "tbody", "tfoot"}, {"tbody", "thead", "tfoot", "table"}, {"table"}),
}
# Words in class, id or role that name a part around the text.
_PURPOSE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_AROUND = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus reply "
    "replies share sharing social related recommended widget toolbar pagination search login complementary contentinfo".split()
)


_BLOCKS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("blocks", pa.list_(pa.string())), ("main", pa.list_(pa.bool_()))])
_PAIRS = pa.schema([("url", pa.string()), ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
_TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_shared", pa.int64())])
_ADDRESS = r"^(?:[^/?#]*//)?([^/?#]*)([^?#]*)"  # host and path of a URL


_HEADING = re.compile(r"<(h[1-6])\b[^>]*>(.*?)</\1\s*>", re.I | re.S)


def _purposes(attributes: str, parts: str = r"[^a-z]+") -> set[str]:
    """What class, id and role say about an element's purpose, if anything."""
    return _AROUND & {word for value in _PURPOSE.findall(attributes) for word in re.split(parts, value.lower().strip("\"'"))}


def _headings(markup: str) -> list[str]:
    """The headings in the header of an article."""
    texts = (re.sub(r"<[^>]*>", "", found[1]) for found in _HEADING.findall(markup))
    return [text for text in (" ".join(html.unescape(text).split()) for text in texts) if text]


def blocks_of(page: str) -> list[str]:
    """Text blocks of a page in order: those of its ``article`` and ``main`` elements, or all if it has none."""
    blocks, main = marked_blocks(page)
    return blocks if main is None else [text for text, inside in zip(blocks, main) if inside]


def marked_blocks(page: str) -> tuple[list[str], list[bool] | None]:
    """All text blocks of a page in order, and which are in an ``article`` or ``main`` element, if it has any."""
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    inside, settled, at = 0, False, 0
    dropped, depth = "", 0
    header = -1  # where the content of an article's own header begins, while in one

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, inside > 0))
        parts.clear()

    while tag := _TAG.search(page, at):
        if not dropped:
            parts.append(page[at : tag.start()])
        at = tag.end()
        ends, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        name = (name or "").lower()
        if dropped and dropped == "p" and name and name not in _INLINE and not (ends and name == "p"):
            dropped = ""  # a paragraph also ends where the next block begins
        if dropped in _OPEN_ENDED:
            following, parents, inner = _OPEN_ENDED[dropped]
            if depth == 1 and ends and name == dropped:
                dropped = ""
                continue
            if depth > 1 or name not in (parents if ends else following):
                depth += (name in inner) * (-1 if ends else 1)
                continue
            dropped = ""
        if dropped:
            depth += (name == dropped) * (-1 if ends else 1)
            if not depth:
                if header >= 0:
                    blocks += [(text, True) for text in _headings(page[header : tag.start()])]
                dropped, header = "", -1
            continue
        if not name:
            continue
        if name not in _INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        # Of a class like "comments-open", an article only has a part, but comments are articles of a whole class.
        purposes = _purposes(attributes, r"\s+" if name in _MAIN else r"[^a-z]+") if attributes and not ends else set()
        if name in _MAIN and not purposes:
            inside = max(0, inside + (-1 if ends else 1))
            settled = True
        elif not ends and name not in _VOID and not attributes.endswith("/"):
            if name in _RAW:
                end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name in _DROPPED or name not in ("body", "html") and purposes:
                if inside and (name == "header" or purposes == {"header"}):
                    if re.fullmatch("h[1-6]", name):
                        continue
                    header = at
                dropped, depth = name, 1
    if not dropped:
        parts.append(page[at:])
    close()
    return [text for text, _ in blocks], [main for _, main in blocks] if settled else None


def shared_lines(lines: list, others: list) -> set[int]:
    """Positions of the lines, or their hashes, that a longest common subsequence aligns with those of another page."""
    places: dict = {}
    for place, line in enumerate(others):
        places.setdefault(line, []).insert(0, place)
    ends: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for place in places.get(line, ()):
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
            links[k : k + 1] = [(i, links[k - 1] if k else None)]
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def _neighbours(pages: Iterator[dict]) -> Iterator[dict]:
    """For each URL of pages in order, the lines of the nearest different pages of its host on both sides."""
    urls, own, before = [], None, []
    for page in chain(pages, [None]):
        if own and page and (page["host"], page["lines"]) == (own["host"], own["lines"]):
            urls.append(page["url"])
            continue
        same_host = own and page and page["host"] == own["host"]
        yield from ({"url": url, "before": before, "after": page["lines"] if same_host else []} for url in urls)
        before = own["lines"] if same_host else []
        own, urls = page, [page["url"]] if page else []


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page; ``pages`` needs page_id, url and html.

    Returns page_id, url, text, n_shared (lines that a neighbouring page has too) and n_chars. One page of each URL stands in
    the order of host and path. The order is dealt by ranges, so one large host is spread over many tasks, and a page at the
    edge of a range has a neighbour on the inner side only. Neighbours travel as hashes of their lines.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, main = zip(*(marked_blocks(page.as_py() or "") for page in batch.column("html"))) if len(batch) else ((), ())
            columns = [batch.column("page_id"), batch.column("url"), pa.array(blocks, _BLOCKS.types[2]), pa.array(main, _BLOCKS.types[3])]
            yield pa.RecordBatch.from_arrays(columns, schema=_BLOCKS)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _neighbours(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, _PAIRS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.to_pylist():
                lines, main = page["lines"], page["main"]
                shared = shared_lines(lines, page["before"] or []) | shared_lines(lines, page["after"] or [])
                kept = (block for i, block in enumerate(page["blocks"]) if (i not in shared if main is None else main[i]))
                texts.append({"page_id": page["page_id"], "url": page["url"], "text": "\n".join(kept), "n_shared": len(shared)})
            yield pa.RecordBatch.from_pylist(texts, _TEXTS)

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    pages = pages.mapInArrow(read, "page_id long, url string, blocks array<string>, main array<boolean>")
    lines = F.transform("blocks", lambda block: F.xxhash64(block)).alias("lines")
    one = pages.where("url IS NOT NULL").select("url", "page_id", lines)
    one = one.groupBy("url").agg(F.min_by("lines", F.struct("page_id", "lines")).alias("lines"))
    host, path = (F.regexp_extract("url", _ADDRESS, i) for i in (1, 2))
    order = ["host", "path", "url"]
    one = one.withColumns({"host": host, "path": path}).repartitionByRange(*order).sortWithinPartitions(*order)
    pairs = one.select("url", "host", "lines").mapInArrow(pair, "url string, before array<long>, after array<long>")
    # Both sides are shuffled for the join alone, so Spark can split a URL with very many fetches.
    compared = pages.join(pairs.hint("merge"), "url", "left").select("page_id", "url", "blocks", "main", lines, "before", "after")
    texts = compared.mapInArrow(compare, "page_id long, url string, text string, n_shared long")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
