"""Main text of web pages.

Every page is compared with its nearest page by URL path on the same host: their lines are aligned by longest
common subsequence, and lines that both have are taken for the site's template. Menus, notices and footers
repeat from page to page, the text does not.

The marks of a page then check what the comparison found. Where it marks its article (``article``, else
``main``), lines outside are left out even if no other page has them, as adverts differ from page to page, and
lines inside are kept even if they repeat, as articles are copied. An article that repeats as a whole beside one
that doesn't is a teaser, and stays out. Pages without a mark lose the lines they share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.storage import stored
from sparkworks.operators.sizing import broadcast_if_small

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text; a header counts only outside the article.
OTHER = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video".split())
# Words of class names, ids and roles that say the same of any element, as long as no others than these stand beside them:
# "site-footer" names a footer, "no-footer" and "category-social" don't.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BESIDE_WORDS = frozenset(
    "area bar block body bottom box buttons container form global icons inner left links list main page post posts primary right "
    "secondary section site slot top wrap wrapper".split())
# Elements whose end tag may be left out, with those of the same kind that end them.
UNENDED = {"p": (), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"),
           "th": ("td", "th"), "tr": ("tr", "td", "th")}
ARTICLE_MARK = r"(?i)<(article|main)[\s>/]"

_TEXT_DDL = "page_id long, url string, text string"
_ROW_DDL = "row struct<page_id: long, content: long>"
_LINES_DDL = f"{_ROW_DDL}, host string, path string, articles array<int>, lines array<string>"
_EDGES_DDL = "task int, at_end boolean, host string, path string, lines array<long>"


def _names_other(names: Iterable[str]) -> bool:
    """Whether one of the names is made up of words for other things than main text."""
    parts = [frozenset(re.split(r"[-_]+", name.lower())) for name in names]
    return any(words & OTHER_WORDS and words <= OTHER_WORDS | BESIDE_WORDS for words in parts)


class _Blocks(HTMLParser):
    """Collects the text blocks of a page as ``(where, number, text)``: in which article, in which main, or elsewhere.

    Without ``by_name``, only tags tell what is not main text.
    """

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str]] = []
        self._by_name = by_name
        self._text: list[str] = []
        self._open = Counter()
        self._number = Counter()
        self._skipped: list[str] = []  # the element that is left out, and the blocks open inside it

    def _where(self) -> str:
        return "article" if self._open["article"] else "main" if self._open["main"] else ""

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._where(), self._number[self._where()], text))
        self._text.clear()

    def _still_skipping(self, tag: str) -> bool:
        """Whether what is left out goes on at the start of ``tag``, which may end elements without an end tag."""
        while self._skipped and self._skipped[-1] in UNENDED and (
                self._skipped[-1] == "p" and tag in BLOCKS or self._skipped[-1] in UNENDED.get(tag, ())):
            self._skipped.pop()
        return bool(self._skipped)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._still_skipping(tag):
            if tag not in VOID and (tag in BLOCKS or tag == self._skipped[0]):
                self._skipped.append(tag)
            return
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        names = chain.from_iterable(v.split() for k, v in attrs if v and k in ("class", "id", "role"))
        named = self._by_name and (self._where() or tag not in ("html", "body", "article", "main")) and _names_other(names)
        if named or tag in OTHER or tag == "header" and not self._where() or "hidden" in dict(attrs):
            self._skipped = [tag]
        elif tag in ("article", "main"):
            self._number[tag] += not self._open[tag]
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
            return
        if self._skipped:
            if tag not in BLOCKS or self._skipped[0] not in UNENDED:
                return
            self._skipped = []  # the element around it ends
        if tag in BLOCKS:
            self._end_block()
        if self._open[tag]:
            self._open[tag] -= 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:  # HTML ignores the slash
            self.handle_starttag(tag, attrs)
            if tag in ("script", "style"):
                self.set_cdata_mode(tag)

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def all_blocks(html: str | None) -> list[tuple[int, str]]:
    """All text blocks of a page, each with the number of the article (else of the ``main``) it stands in, 0 outside.

    What is marked as other than text is left out. Names are only believed as long as they leave some text.
    """
    for by_name in (True, False):
        parser = _Blocks(by_name)
        parser.feed(html or "")
        parser.close()
        for mark in ("article", "main"):
            if any(where == mark for where, _, _ in parser.blocks):
                return [(number if where == mark else 0, text) for where, number, text in parser.blocks]
        if parser.blocks and not re.search(ARTICLE_MARK, html):
            break
    return [(0, text) for _, _, text in parser.blocks]


def page_blocks(html: str | None) -> list[str]:
    """Text blocks of the article, else of ``main``, else of the whole page, without what is marked as other."""
    blocks = all_blocks(html)
    return [text for article, text in blocks if article] or [text for _, text in blocks]


def repeated_blocks(articles: list[int], shared: set[int]) -> list[int]:
    """Places in ``page_blocks`` of what belongs to the template, from the ``shared`` ones of all blocks.

    ``articles`` are the numbers from ``all_blocks``.
    """
    if not any(articles):
        return sorted(shared)
    marked = [(article, k in shared) for k, article in enumerate(articles) if article]
    own = {article for article, repeats in marked if not repeats}
    return [k for k, (article, _) in enumerate(marked) if own and article not in own]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others`` (J. W. Hunt and T. G. Szymanski, 1977)."""
    places: dict[str, list[int]] = {}
    for at in range(len(others) - 1, -1, -1):
        places.setdefault(others[at], []).append(at)
    ends: list[int] = []  # the least last place in ``others`` of a subsequence of each length
    last: list[tuple] = []  # that subsequence, as its last place in ``lines`` and what comes before
    for k, line in enumerate(lines):
        for at in places.get(line, ()):  # from the back, so that a line is used once
            length = bisect_left(ends, at)
            step = (k, last[length - 1] if length else None)
            ends[length:length + 1], last[length:length + 1] = [at], [step]
    found, step = set(), last[-1] if last else None
    while step is not None:
        found.add(step[0])
        step = step[1]
    return found


def without_template(pages: Iterator[tuple[str, str, list, object]]) -> Iterator[tuple[object, list]]:
    """``(key, lines)`` of each page less the lines it shares with its nearest neighbour, as ``with_template`` finds them."""
    for key, lines, shared in with_template(pages):
        yield key, [line for k, line in enumerate(lines) if k not in shared]


def with_template(pages: Iterator[tuple[str, str, list, object]]) -> Iterator[tuple[object, list, set[int]]]:
    """``(key, lines, shared)`` of each page: the places of the lines it shares with its nearest neighbour.

    ``pages`` gives ``(host, path, lines, key)`` in order of host and path. Neighbours with the same lines are
    copies, not a template; the next page that differs is taken. A page alone on its host shares none.
    """
    def near(page: tuple, other: tuple | None) -> int:
        return -1 if other is None or other[0] != page[0] else len(commonprefix([page[1], other[1]]))

    def settle(before: tuple | None, run: tuple, after: tuple | None) -> Iterator[tuple[object, list, set[int]]]:
        other = before if near(run, before) >= near(run, after) else after
        shared = shared_lines(run[2], other[2]) if near(run, other) >= 0 else set()
        for key in run[3]:
            yield key, run[2], shared

    before = run = None
    for host, path, lines, key in pages:
        if run and (host, lines) == (run[0], run[2]):
            run[3].append(key)
            continue
        after = (host, path, lines, [key])
        if run:
            yield from settle(before, run, after)
        before, run = run, after
    if run:
        yield from settle(before, run, None)


def differing(pages: Iterable[tuple[str, str, list[str]]]) -> Iterator[tuple[str, str, list[str]]]:
    """The first ``(host, path, lines)`` of each run of copies."""
    last = None
    for page in pages:
        if last is None or (page[0], page[2]) != (last[0], last[2]):
            yield page
        last = page


def pages_around(edges: dict[int, tuple[list, list]]) -> dict[int, tuple[list, list]]:
    """For each task, the two differing pages before and after its own, from the first two and last three of each.

    Two are enough: the nearer one may be a copy of the task's own page.
    """
    before, after, near = {}, {}, []
    for task in sorted(edges):
        before[task] = near
        near = [*differing(near + edges[task][1])][-2:]
    near = []
    for task in sorted(edges, reverse=True):
        after[task] = near
        near = [*differing(edges[task][0] + near)][:2]
    return {task: (before[task], after[task]) for task in edges}


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` of every row: its main text, blocks parted by an empty line.

    White space inside a block becomes one space. Null and empty pages, and pages without text, give an empty
    text. Rows that repeat come out as often as they go in; a null URL counts as a host of its own. Pages
    are compared by hashes of their lines, within tasks that hold neighbouring URLs; each task also gets the pages
    next to its own from the tasks around it.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.select(F.struct("page_id", F.xxhash64("url", "html").alias("content")).alias("row"), "*")

    def lined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [all_blocks(html.as_py()) for html in batch.column("html")]
            yield pa.record_batch([*[batch.column(n) for n in ("row", "host", "path")],
                                   pa.array([[article for article, _ in page] for page in blocks], pa.list_(pa.int32())),
                                   pa.array([[text for _, text in page] for page in blocks], pa.list_(pa.string()))],
                                  ["row", "host", "path", "articles", "lines"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, last = None, [], deque(maxlen=3)

        def read() -> Iterator[tuple[str, str, list[int]]]:
            nonlocal task
            for batch in batches:
                for own, *page in zip(*[batch.column(n) for n in ("task", "host", "path", "lines")]):
                    task = own.as_py()
                    yield tuple(value.as_py() for value in page)

        for page in differing(read()):
            last.append(page)
            if len(first) < 2:
                first.append(page)
        found = [(task, at_end, *page) for at_end, some in ((False, first), (True, last)) for page in some]
        if found:
            types = [pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                  ["task", "at_end", "host", "path", "lines"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("host", "path", "lines", "row", "articles", "task")
        read = ((*page[:3], page[3:]) for batch in batches for page in zip(*[batch.column(n).to_pylist() for n in names]))
        for own in read:
            before, after = around[own[3][2]]
            known = lambda some: [(*page, None) for page in some]
            for key, _, shared in with_template(chain(known(before), [own], read, known(after))):
                if key and (repeated := repeated_blocks(key[1], shared)):
                    yield pa.record_batch([pa.array([key[0]], pa.struct([("page_id", pa.int64()), ("content", pa.int64())])),
                                           pa.array([repeated], pa.list_(pa.int32()))], ["row", "repeated"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, repeated in zip(batch.column("html"), batch.column("repeated")):
                left_out = set(repeated.as_py() or ())
                texts.append("\n\n".join(text for k, text in enumerate(page_blocks(html.as_py())) if k not in left_out))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    lines = stored(rows.select("row", "html", F.lower(F.substring_index(address, "/", 1)).alias("host"), address.alias("path"))
                   .mapInArrow(lined, _LINES_DDL).withColumn("lines", F.transform("lines", lambda line: F.xxhash64(line))), "page-lines")
    order = ("host", "path", "row")
    # Kept by task, so that the tasks and their edges stay the same in both passes.
    in_order = lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()).checkpoint()
    found: dict[int, tuple[list, list]] = {}
    for r in in_order.mapInArrow(edges, _EDGES_DDL).collect():
        found.setdefault(r["task"], ([], []))[r["at_end"]].append((r["host"], r["path"], r["lines"]))
    around = pages_around(found)
    template = stored(in_order.mapInArrow(compared, f"{_ROW_DDL}, repeated array<int>").dropDuplicates(["row"]), "page-template")
    return rows.join(broadcast_if_small(template), "row", "left").select("page_id", "url", "html", "repeated").mapInArrow(
        written, _TEXT_DDL)
