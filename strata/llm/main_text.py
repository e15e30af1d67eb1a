"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one site repeat the same frame around different articles.  Pages are
therefore put in the order of host and URL path, each is compared with the
page beside it whose path is most alike, and the lines that both share, by a
longest common subsequence, are deleted.

A check on the markup follows, because a shared line need not be frame (two
pages may print the same article) and a frame may be unlike the neighbour's:

* lines inside elements for menus, headers, footers, sidebars, notices,
  adverts, forms and reader comments are never part of the text;
* a shared line inside ``<article>`` or ``<main>`` is kept;
* a page whose remaining lines are all shared is a copy and keeps them.

Only hashes of lines take part in the comparison, so what is sorted and joined
is small; the pages themselves are read again for the text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button"}
#: Elements of the frame around an article.
FRAME = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Elements that hold the article.
CONTENT = {"article", "main"}
#: Words in a class, id or role that mark the frame.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo",
    "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Elements within a line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in SILENT}


def lines(page: str) -> list[tuple[str, str]]:
    """(text, place) of every block in page order; place is frame, content or open.

    Character references are decoded, white space becomes single spaces and
    empty blocks are left out.
    """
    out: list[tuple[str, str]] = []
    text: list[str] = []
    places = [("", "open")]  # open elements that set a place
    depth: Counter[str] = Counter()

    def close() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            out.append((" ".join(words), places[-1][1]))
        text.clear()

    at = 0
    while token := _TOKEN.search(page, at):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            if name in INLINE and places[-1][0] != name:
                continue
            close()
            if depth[name] and any(p[0] == name for p in places):
                depth[name] -= 1
                while places[-1][0] != name:
                    depth[places[-1][0]] -= places[-1][0] != ""
                    places.pop()
                places.pop()
            continue
        if name in SILENT:
            close()
            end = _END[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        found = _MARKS.findall(token[3])
        marked = any(w in FRAME_WORDS for m in found for w in re.split(r"[^a-z]+", "".join(m).lower()))
        if name in INLINE and not marked:
            text.append(" " if name == "br" else "")
            continue
        close()
        if name in VOID:
            continue
        place = places[-1][1]
        if name in CONTENT and not marked:
            place = "content"
        elif marked or name in FRAME or (name == "header" and place != "content"):
            place = "frame"
        places.append((name, place))
        depth[name] += 1
    text.append(page[at:])
    close()
    return out


def main_text(page: str, shared: list[int]) -> str:
    """The page's text, given the positions of lines it shares with its neighbour."""
    kept = [(i, text, place) for i, (text, place) in enumerate(lines(page)) if place != "frame"]
    same = set(shared)
    if any(i not in same for i, _, _ in kept):
        kept = [k for k in kept if k[2] == "content" or k[0] not in same]
    return "\n".join(text for _, text, _ in kept)


def common_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and in ``b`` of a longest common subsequence.

    A repeated line is matched with the line of the same rank, which keeps the
    work near-linear for pages of equal lines.
    """

    def ranked(values: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        return [(v, seen.update((v,)) or seen[v]) for v in values]

    where = {key: i for i, key in enumerate(ranked(b))}
    pairs = [(i, where[key]) for i, key in enumerate(ranked(a)) if key in where]
    tails: list[int] = []
    ends: list[int] = []  # pair that ends the best run of each length
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(tails, j)
        before.append(ends[n - 1] if n else -1)
        tails[n : n + 1], ends[n : n + 1] = [j], [k]
    k, run = (ends[-1] if ends else -1), []
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return [i for i, _ in reversed(run)], [j for _, j in reversed(run)]


def neighbours(pages: DataFrame) -> DataFrame:
    """(key, shared): positions of the lines that each page shares with its nearest neighbour."""

    @F.arrow_udf("array<long>")
    def line_hashes(page: pa.Array) -> pa.Array:
        found = [np.array([text for text, _ in lines(p or "")], object) for p in page.to_pylist()]
        return pa.array([pd.util.hash_array(f, categorize=False).view(np.int64) for f in found], pa.list_(pa.int64()))

    @F.arrow_udf("struct<alike: int, left: array<int>, right: array<int>>")
    def compare(a: pa.Array, b: pa.Array, path_a: pa.Array, path_b: pa.Array) -> pa.Array:
        rows = []
        for x, y, p, q in zip(a.to_pylist(), b.to_pylist(), path_a.to_pylist(), path_b.to_pylist()):
            left, right = common_lines(x, y)
            alike = next((i for i, (c, d) in enumerate(zip(p, q)) if c != d), min(len(p), len(q)))
            rows.append({"alike": alike, "left": left, "right": right})
        ints = pa.list_(pa.int32())
        return pa.array(rows, pa.struct([("alike", pa.int32()), ("left", ints), ("right", ints)]))

    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1)
    sketch = pages.select("key", host.alias("host"), path.alias("path"), line_hashes("html").alias("lines")).dropDuplicates(["key"])
    ordered = sketch.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "page-lines")

    # Number the rows through: a partition starts where the ones before it end.
    part = F.shiftright("at", 33)
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    bases = pages.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part long, base long")
    numbered = ordered.withColumn("part", part).join(F.broadcast(bases), "part")
    numbered = numbered.select("key", "host", "path", "lines", (F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("n"))
    after = numbered.select(F.col("key").alias("key2"), F.col("host").alias("host2"), F.col("path").alias("path2"), F.col("lines").alias("lines2"), (F.col("n") - 1).alias("n"))
    pairs = numbered.join(after, "n").where("host = host2").select("key", "key2", compare("lines", "lines2", "path", "path2").alias("c"))
    sides = F.array(
        F.struct(F.col("key"), F.col("c.alike"), F.lit(0).alias("side"), F.col("c.left").alias("shared")),
        F.struct(F.col("key2").alias("key"), F.col("c.alike"), F.lit(1).alias("side"), F.col("c.right").alias("shared")),
    )
    each = pairs.select(F.inline(sides))
    return each.groupBy("key").agg(F.max_by("shared", F.struct("alike", "side")).alias("shared"))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text), one row per input row; text is empty where a page has none.

    A NULL page is empty.  A page that is alone on its host, or has no host,
    is judged by its markup.  Equal rows get equal texts.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), F.col(url_col).alias("given"))
    rows = rows.withColumn("key", F.xxhash64("id", "url", "html"))

    @F.arrow_udf("string")
    def extract(page: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array([main_text(p, s or []) for p, s in zip(page.to_pylist(), shared.to_pylist())], pa.string())

    found = rows.join(neighbours(rows), "key", "left")
    return found.select(F.col("id").alias(id_col), F.col("given").alias(url_col), extract("html", "shared").alias("text"))


def pages_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page, and its length in characters."""
    texts = page_texts(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
