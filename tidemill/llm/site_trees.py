"""Main text of web pages by comparison with other pages of their site.

The element trees of all pages of a host are merged: elements with the same path
of tags and classes are one node of the site's tree.  A node whose content
hardly varies over the site's pages has low importance, measured by the entropy
of its contents.  Nodes that HTML or their class name sets apart from the article,
such as menus and forms, have none.  Each page's text is what remains when the
branches of low importance are removed.  The element that is the article, and what
lies in it, is never judged by how often it is repeated: sites also copy articles.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.tables import read_table

#: Importance runs from 0 (the same on every page) to 1 (different on every page).
LEAST_IMPORTANCE = 0.3
#: A node must be on this many different pages of a site before its content can count as repeated.
LEAST_PAGES = 3
#: Parts that the pages of each site are dealt into, so that no task has to take a whole site.
SALTS = 64

#: Elements whose content is never read.
RAW = "script|style|noscript|template|textarea|iframe|svg|object|select|title"
#: Elements that are no part of an article.
APART = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head", "fieldset"}
#: Words in class names and ids that mark such elements too, unless they hold the page's article.
APART_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "share", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that names never set apart.
WHOLE = {"html", "body", "main", "article"}
#: Such an element, or one around it, is never removed because it is repeated.
_KEPT = re.compile(r"/(?:main|article|body|html)(?=[/\[]|$)")
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag ends these open elements, whose end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def text_nodes(source: str) -> list[tuple[str, str]]:
    """Pieces of text in page order with the path of their element; a piece ``" "`` stands for a block's edge.

    An element that its name sets apart is kept when it holds ``main``, or the
    first article of a page that has neither ``main`` nor an article elsewhere.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, apart from the article, elements around that names set apart
    pieces: list[tuple[str, str, tuple[int, ...]]] = []
    named = 0
    holders: set[int] = set()  # named elements around main
    around_article: tuple[int, ...] | None = None  # the fewest names: none once an article stands free
    has_main = False
    at = 0

    def place() -> tuple[str, bool, tuple[int, ...]]:
        return stack[-1][1:] if stack else ("", False, ())

    for tag in _TAG.finditer(source):
        path, apart, names_around = place()
        if tag.start() > at and not apart:
            pieces.append((path, html.unescape(source[at : tag.start()]), names_around))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            pieces.append((path, " ", ()))
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            ended = ENDS.get(name, set()) | {"p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        path, apart, names_around = place()
        names = " ".join(value.strip("\"'") for _, value in _NAME.findall(tag[4] or "")).lower()
        if name in INLINE:
            stack.append((name, path, apart or bool(APART_NAMES & set(re.split(r"[^a-z]+", names))), names_around))
            continue
        apart = apart or name in APART
        if name == "main" and not apart:
            has_main = True
            holders.update(names_around)
        elif name == "article" and not apart and (around_article is None or not names_around):
            around_article = names_around
        elif name not in WHOLE and APART_NAMES & set(re.split(r"[^a-z]+", names)):
            named += 1
            names_around = (*names_around, named)
        # the site's header stands outside the article; an article's own header has its title
        apart = apart or (name == "header" and not any(t in ("article", "main") for t, *_ in stack))
        style = re.sub(r"\d+", "", names)
        stack.append((name, f"{path}/{name}[{style}]" if style else f"{path}/{name}", apart, names_around))
    path, apart, names_around = place()
    if at < len(source) and not apart:
        pieces.append((path, html.unescape(source[at:]), names_around))
    if not has_main:
        holders.update(around_article or ())
    return [(path, piece) for path, piece, names_around in pieces if holders.issuperset(names_around)]


def _branches(path: str) -> Iterator[str]:
    """The path and those of its ancestors, as far as they may be removed: nothing in an article, nor around the whole page."""
    kept = list(_KEPT.finditer(path))
    if any(m[0] in ("/main", "/article") for m in kept):
        return
    end, least = len(path), kept[-1].end() if kept else 0
    while end > least:
        yield path[:end]
        end = path.rfind("/", 0, end)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and branch, a checksum of the branch's text, and one of the whole page."""
    for batch in batches:
        hosts, paths, sums, wholes = [], [], [], []
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page: dict[str, int] = {}
            whole = 0
            for path, piece in text_nodes(source or ""):
                if piece != " " and (words := piece.split()):
                    data = " ".join(words).encode("utf-8", "surrogatepass")
                    whole = zlib.crc32(data, whole)
                    for branch in _branches(path):
                        page[branch] = zlib.crc32(data, page.get(branch, 0))
            hosts += [host] * len(page)
            paths += page
            sums += page.values()
            wholes += [whole] * len(page)
        columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(sums, pa.int64()), pa.array(wholes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "content", "page"])


def _host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def repeated_branches(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, branches``: for each site the branches of its tree that have low importance."""
    contents = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html")).where("host != ''")
    # copies of a page count once
    different = contents.mapInArrow(_contents, "host string, path string, content long, page long").distinct()
    counted = different.groupBy("host", "path", "content").count()
    nodes = counted.groupBy("host", "path").agg(F.sum("count").alias("pages"), F.sum(F.expr("count * ln(count)")).alias("same"))
    # the entropy of the contents' shares over its largest value, ln(pages)
    importance = 1 - F.col("same") / (F.col("pages") * F.log("pages"))
    return nodes.where((F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).groupBy("host").agg(F.collect_list("path").alias("branches"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", name: str = "text") -> DataFrame:
    """The input rows with ``text``, the page's main text.

    Character references are decoded, white space within a block is one space, and
    blocks are joined by one space.  Null and empty pages have an empty text; pages
    without a host are judged without a site.  An existing column of the new name is replaced.
    """
    pages = pages.drop(name)
    low = repeated_branches(pages, url_col, html_col).select(
        F.col("host").alias("_site"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), F.col("branches").alias("_branches")
    )
    salt = F.pmod(F.xxhash64(url_col, F.length(html_col)), F.lit(SALTS))
    joined = pages.join(low, (_host(url_col) == F.col("_site")) & (salt == F.col("_salt")), "left").drop("_site", "_salt")
    schema = StructType([*pages.schema.fields, StructField(name, StringType())])
    at = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, branches in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                removed = set(branches or ())
                known: dict[str, bool] = {}
                pieces = []
                for path, piece in text_nodes(source or ""):
                    if path not in known:
                        known[path] = not removed or removed.isdisjoint(_branches(path))
                    if known[path]:
                        pieces.append(piece)
                    else:
                        pieces.append(" ")
                texts.append(" ".join("".join(pieces).split()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], name])

    return joined.mapInArrow(run, schema)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
