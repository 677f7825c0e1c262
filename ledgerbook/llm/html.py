"""Main text of web pages.

Every page is compared with the pages of its host: what many different pages repeat is
boilerplate. Markup narrows down what is compared to the text inside ``article`` or ``main``,
where there is one, without the parts that it tells to be something else.

Articles may quote each other, so a repeated text within them is boilerplate only where it has a
place of its own: most of the host's articles have the same text in that kind of element, as with
a notice or a menu in a box. On pages that don't mark their article, boilerplate is whole blocks in
a row and long runs of words wherever they begin. Every repeated run of at least n words consists
of repeated runs of exactly n words, so grouping those finds each one in its full length.
Ordinary phrases are shorter, and pages with the same text count as one.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage
from ledgerbook.llm.words import split_words, windows

_MAIN = {"article", "main"}
_OTHER = {"nav", "header", "footer", "aside", "form", "dialog", "button", "select", "menu", "iframe", "title",
          "noscript", "template", "svg", "object", "canvas"}
#: Names of other parts of a page as a class, id or role, and words that may stand beside them in one name.
_PART = (r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|menu|nav|navigation|newsletter|"
         r"notices?|popup|promo|related|share|sharing|sidebar|sponsored|subscribe|footer|complementary|contentinfo)")
_BESIDE = (r"(?:area|article|articles|bar|block|bottom|box|button|buttons|container|entry|form|inner|item|items|left|links?|list|main|"
           r"outer|page|posts?|reader|right|section|signup|site|slot|top|unit|user|widget|wrapper|\d+)")
_NAMES = re.compile(rf"(?:^|\s)(?:{_BESIDE}[_-]+)*+{_PART}(?:[_-]+(?:{_PART}|{_BESIDE}))*+(?=\s|$)", re.I)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Start tags that end an open paragraph.
_AFTER_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "dt", "dd", "fieldset",
            "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
            "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
_CELLS = {"td", "th", "caption"}
_ROWS = _CELLS | {"tr"}
_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
#: Elements whose end tag may be missing: a start tag ends those named first, if none of the second lies between.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
             **dict.fromkeys(("td", "th"), (_CELLS, {"table"})), "tr": (_ROWS, {"table"}),
             **dict.fromkeys(("thead", "tbody", "tfoot"), (_GROUPS, {"table"}))}
_WALLS = _CELLS | {"table", "object", "template", "button"}
#: A tag that lacks its end stops before the next one, so that no text is searched twice.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                  r"""<(/?)([a-z][^\s/<>"']*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)(?:>|(?=<[a-z/!]))""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(100_000)
def _kind(around: int, name: str, classes: str) -> int:
    """Number of a kind of element: its name, its classes and the kind of the element around it."""
    return _number(f"{around} {name} {classes}")


class _Open:
    """The open blocks around a place, outermost first, their kinds, and where each name stands among them."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.kinds = [0]
        self.places: dict[str, list[int]] = {}

    def push(self, name: str, attributes: str) -> None:
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        classes = _CLASS.search(attributes) if attributes else None
        # an article is the same place wherever it stands on its page
        self.kinds.append(_kind(0 if name in _MAIN else self.kinds[-1], name, " ".join(filter(None, classes.groups())) if classes else ""))

    def cut(self, left: int) -> None:
        while len(self.names) > left:
            self.places[self.names.pop()].pop()
            self.kinds.pop()

    def _last(self, names: set[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def left_by(self, name: str, ends: bool) -> int:
        """How many of the blocks a tag leaves open."""
        def innermost(names: set[str], walls: set[str]) -> int:
            at = self._last(names)
            return at if at >= 0 and at >= self._last(walls) else len(self.names)

        if ends:
            return innermost({name}, set() if name in _MAIN else {"table"} if name in _GROUPS | {"table"} else _WALLS)
        left = innermost({"p"}, _WALLS) if name in _AFTER_P else len(self.names)
        if name in _SIBLINGS:
            names, walls = _SIBLINGS[name]
            wall = self._last(walls)
            for places in filter(None, map(self.places.get, names)):
                if places[-1] > wall:
                    left = min(left, places[bisect(places, wall)])
        return left


def has_main(page: str) -> bool:
    """Whether a tag of the page, not of a comment or script, opens an ``article`` or ``main``."""
    return any((tag[2] or "").lower() in _MAIN and not tag[1] for tag in _TAG.finditer(page))


def blocks(page: str, inside: bool) -> list[str]:
    """Texts of a page's blocks in order; ``inside`` keeps to ``article`` and ``main``."""
    return [text for text, _ in placed_blocks(page, inside)]


def placed_blocks(page: str, inside: bool) -> list[tuple[str, int]]:
    """The ``blocks`` of a page, each with the kind of the element that it stands in.

    Character references are decoded and white space becomes one space. A part that is left
    out ends where its element does: at its own closing tag, at a tag that implies it (the next
    block after a paragraph, the next item of a list, the end of the parent) or with the article
    around it. Class names count on blocks only, not on elements within a line.
    """
    found, text, main, at = [], [], 0, 0
    opened, kind = _Open(), 0
    skipped = None  # place among the open blocks of the one that is left out

    def close() -> None:
        if text:
            if words := " ".join(html.unescape("".join(text)).split()):
                found.append((words, kind))
            text.clear()

    for tag in _TAG.finditer(page):
        if skipped is None and (main or not inside):
            text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br" and skipped is None:
            text.append(" ")
        if not name or name in _INLINE or name == "br":
            continue
        kind = opened.kinds[-1]
        opened.cut(opened.left_by(name, bool(tag[1])))
        if skipped is not None and len(opened.names) <= skipped:
            skipped = None
        if name in _MAIN:
            close()
            main, skipped = max(0, main + (-1 if tag[1] else 1)), None
        elif skipped is None:
            close()
        if tag[1] or name in _VOID or name == "svg" and tag[3].endswith("/"):
            continue
        if skipped is None and name not in _MAIN and (name in _OTHER or name not in ("html", "body") and any(
                _NAMES.search(next(filter(None, n), "")) for n in _NAMED.findall(tag[3]))):
            skipped = len(opened.names)
        opened.push(name, tag[3])
    if skipped is None and (main or not inside):
        text.append(page[at:])
    kind = opened.kinds[-1]
    close()
    return found


def _parsed() -> Callable:
    """Whether a page marks its article, its blocks, and its whole text in each kind of element."""
    kind = pa.struct([("marked", pa.bool_()), ("blocks", pa.list_(pa.struct([("text", pa.string()), ("kind", pa.int64())]))),
                      ("places", pa.list_(pa.struct([("kind", pa.int64()), ("text", pa.int64()), ("words", pa.int32())])))])

    def parse(page: str) -> dict:
        marked = has_main(page)
        found = placed_blocks(page, marked)
        places: dict[int, list[str]] = {}
        for text, at in found if marked else ():
            places.setdefault(at, []).append(text)
        return {"marked": marked, "blocks": [{"text": text, "kind": at} for text, at in found],
                "places": [{"kind": at, "text": _number("\n".join(texts)), "words": sum(t.count(" ") + 1 for t in texts)}
                           for at, texts in places.items()]}

    @F.arrow_udf("struct<marked: boolean, blocks: array<struct<text: string, kind: bigint>>, "
                 "places: array<struct<kind: bigint, text: bigint, words: int>>>")
    def parsed(pages: pa.Array) -> pa.Array:
        return pa.array([parse(p.as_py() or "") for p in pages], kind)

    return parsed


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _runs(least: int, long: int) -> Callable:
    """Runs of a page that may be boilerplate: first word, number of words and hash.

    These are all runs of ``long`` words, and from each block on, and up to each block, the fewest
    whole blocks with ``least`` words.
    """
    kind = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("run", pa.int64())])

    @F.arrow_udf("array<struct<start: int, words: int, run: bigint>>")
    def runs(pages: pa.Array) -> pa.Array:
        parts, ends = [pa.array([], kind)], [0]
        for page in pages.to_pylist():
            first = np.cumsum([0, *(b.count(" ") + 1 for b in page)])  # word that each block begins with
            after = np.searchsorted(first, first + least)
            before = np.searchsorted(first, first - least, "right") - 1
            whole = sorted({(i, int(j)) for i, j in enumerate(after) if j < len(first)} |
                           {(int(i), j) for j, i in enumerate(before) if i >= 0})
            hashes = [_number("\n".join(page[i:j])) for i, j in whole]
            found = windows(split_words(pa.array([" ".join(page)])).hashes, long).view(np.int64)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.append(np.arange(len(found)), [first[i] for i, _ in whole]).astype(np.int32)),
                pa.array(np.append(np.full(len(found), long), [first[j] - first[i] for i, j in whole]).astype(np.int32)),
                pa.array(np.append(found, np.array(hashes, np.int64)))], fields=list(kind)))
            ends.append(ends[-1] + len(parts[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(parts))

    return runs


def _without() -> Callable:
    """The blocks of each page without the words that its runs (start, words) cover."""
    @F.arrow_udf("array<string>")
    def kept_blocks(pages: pa.Array, covers: pa.Array) -> pa.Array:
        out = []
        for page, runs in zip(pages.to_pylist(), covers):
            if runs.is_valid:
                words = [b.split(" ") for b in page]
                start, size = (np.asarray(runs.values.field(i)) for i in range(2))
                edges = np.zeros(sum(map(len, words)) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + size, -1)
                kept = iter((edges.cumsum() == 0).tolist())
                page = [t for ws in words if (t := " ".join([w for w in ws if next(kept)]))]
            out.append(page)
        return pa.array(out, pa.list_(pa.string()))

    return kept_blocks


def _unique_runs(pages: DataFrame, least: int, long: int, many: int) -> DataFrame:
    """Take out of ``blocks`` the runs that many different pages of the host have.

    That is ``many`` pages, or more than half of them on smaller hosts, but three at least where
    there are three.
    """
    rows = pages.where("size(blocks) > 0").withColumn("content", F.xxhash64("blocks"))
    runs = rows.select("host", "page", "content", F.explode(_runs(least, long)("blocks")).alias("at")) \
        .select("host", "page", "content", "at.*")
    sizes = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("n"))
    common = runs.select("host", "run", "content").distinct().groupBy("host", "run").agg(F.count("*").alias("having")) \
        .where("having > 1").join(sizes, "host") \
        .where(f"having >= least(n, {many}, greatest(3, n div 2 + 1))").select("host", "run")
    covered = runs.join(common, ["host", "run"]).groupBy("page").agg(F.collect_list(F.struct("start", "words")).alias("_at"))
    return pages.join(covered, "page", "left").withColumn("blocks", _without()("blocks", "_at")).select(*pages.columns)


def _own_places(articles: DataFrame, least: int, many: int) -> DataFrame:
    """Take out of ``blocks`` the texts that most articles of the host have in the same kind of element.

    That is more than half of the different articles with such an element, and ``many`` at least.
    """
    texts = articles.select("host", F.xxhash64("blocks").alias("content"), F.explode("places").alias("place")).distinct() \
        .groupBy("host", "place").agg(F.count("*").alias("having"))
    common = texts.groupBy("host", "place.kind").agg(F.max(F.struct("having", "place")).alias("top"), F.sum("having").alias("n")) \
        .where(f"top.having >= {many} AND 2 * top.having > n AND top.place.words >= {least}") \
        .groupBy("host").agg(F.collect_list("top.place").alias("common"))
    # Written first, so that Spark knows how small it is and leaves the articles where they are.
    return articles.join(stage(common, "common_places"), "host", "left").withColumn("blocks", F.expr("""
        CASE WHEN arrays_overlap(places, common)
             THEN filter(blocks, b -> NOT array_contains(array_intersect(places, common).kind, b.kind)) ELSE blocks END"""))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least_words: int = 6, long_words: int = 20, many_pages: int = 10) -> DataFrame:
    """The id and url of each page, its main ``text`` and n_chars (code points).

    Blocks are joined by a line feed. Null and empty pages have an empty text. Articles lose a text
    of ``least_words`` words that ``many_pages`` different articles of their host, and most of them,
    have in the same kind of element. Pages without ``article`` or ``main`` lose what ``many_pages``
    different pages of their host have too (fewer on small hosts): whole blocks with ``least_words``
    words in a row, and runs of ``long_words`` words. Pages with the same text are one page in this
    comparison and keep it.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    parsed = stage(rows.select("id", "url", _host("url").alias("host"), F.xxhash64("id", "url", "html").alias("page"),
                               _parsed()("html").alias("parsed")).select("id", "url", "host", "page", "parsed.*"), "page_blocks")
    articles = _own_places(parsed.where("marked"), least_words, many_pages)
    others = parsed.where("NOT marked").select("id", "url", "host", "page", F.col("blocks.text").alias("blocks"))
    both = articles.select("id", "url", F.col("blocks.text").alias("blocks")) \
        .union(_unique_runs(others, least_words, long_words, many_pages).select("id", "url", "blocks"))
    return both.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join("blocks", "\n").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
