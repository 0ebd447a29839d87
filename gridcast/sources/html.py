"""HTML table extraction.

One ``mapInPandas`` pass reads each page with the standard library's
``html.parser`` and emits one row per ``<tr>``: its position on the page and
in its table, the tag and full text of each child element, and two facts
about the whole page that every extraction rule needs (the ``th`` texts in
document order and the first ragged data row). Pages never leave the task
that parsed them, so extraction needs no shuffle; every rule (header lists,
stop-at-ragged, offset headers, records) is then ordinary Spark columns.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

TR_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("tr_idx", IntegerType()),        # position among all tr of the page
    StructField("table_idx", IntegerType()),     # enclosing table, -1 outside any table
    StructField("row_in_table", IntegerType()),  # position among the table's tr
    StructField("tags", ArrayType(StringType())),   # tag of each child element
    StructField("texts", ArrayType(StringType())),  # full text of each child element
    StructField("links", ArrayType(StringType())),  # first link target inside each child
    StructField("th_before", IntegerType()),     # th inside tr met earlier on the page
    StructField("page_headers", ArrayType(StringType())),  # all th inside tr, in order
    StructField("ragged_at", IntegerType()),     # first tr_idx >= 1 whose width != header count
])

VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"))
CELL_TAGS = frozenset(("td", "th"))
# Elements whose content is text, whatever it looks like.
TEXT_TAGS = frozenset(("script", "style", "textarea", "title", "iframe", "noembed", "noframes",
                       "noscript", "xmp", "plaintext", "svg", "math"))
# A well-formed tag, comment or document type, and the text after it.
PLAIN_TOKEN = re.compile(
    r"""<(?:(/?)([A-Za-z][A-Za-z0-9]*)((?:[ \t\r\n\f]+[A-Za-z][A-Za-z-]*="[^"<>\0]*")*)[ \t\r\n\f]*"""
    r"""|!--[^->](?:-?[^->])*--|!(?i:doctype) [^<>"'\[\]]*)>([^<\0]*)""")
LINK_TARGET = re.compile(r"""[ \t\r\n\f]([A-Za-z-]+)="([^"]*)\"""")


class _TableRows(HTMLParser):
    """Collects every tr with its direct child elements' tags and texts.

    Cells and rows left open are closed the way browsers do: a new cell
    closes the open one, a new row or the end of its table closes the row.
    A table inside a cell has rows of its own; the outer row waits for its end
    and keeps the inner text as part of the cell."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[dict] = []
        self.headers: list[str] = []
        self.stack: list[str] = []
        self.table_count = 0
        self.tables: list[list] = []      # open tables: [index, rows seen, depth, outer row]
        self.tr: dict | None = None       # open row
        self.tr_depth = 0                 # stack depth of the open row
        self.cell: list | None = None     # open child of the row: [tag, parts, depth, link]
        self.th_parts: list[list[str]] = []   # texts of open th inside a tr

    def _close_cell(self) -> None:
        if self.cell is not None:
            tag, parts, depth, link = self.cell
            text = "".join(parts)
            self.tr["tags"].append(tag)
            self.tr["texts"].append(text)
            self.tr["links"].append(link)
            self._finish_th(depth)
            del self.stack[depth:]
            self.cell = None

    def _close_tr(self) -> None:
        self._close_cell()
        if self.tr is not None:
            self._finish_th(self.tr_depth)
            del self.stack[self.tr_depth:]
            self.tr = None

    def _close_table(self) -> None:
        self._close_tr()
        self.tr, self.tr_depth, self.cell = self.tables.pop()[3]

    def _open_cells(self) -> list[list]:
        return [c for c in (self.cell, *(t[3][2] for t in self.tables)) if c is not None]

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        if tag == "tr":
            self._close_tr()
            table = self.tables[-1] if self.tables else None
            self.tr = {"table_idx": table[0] if table else -1,
                       "row_in_table": table[1] if table else 0,
                       "tags": [], "texts": [], "links": [], "th_before": len(self.headers)}
            self.rows.append(self.tr)
            if table:
                table[1] += 1
            self.tr_depth = len(self.stack)
        elif tag in CELL_TAGS and self.cell is not None and self.cell[0] in CELL_TAGS \
                and len(self.stack) == self.cell[2] + 1:
            self._close_cell()
        self.stack.append(tag)
        if self.tr is not None and self.cell is None and len(self.stack) == self.tr_depth + 2:
            self.cell = [tag, [], len(self.stack) - 1, None]
        if tag == "a":
            for cell in self._open_cells():
                cell[3] = cell[3] or dict(attrs).get("href")
        if tag == "table":
            self.tables.append([self.table_count, 0, len(self.stack) - 1,
                                (self.tr, self.tr_depth, self.cell)])
            self.table_count += 1
            self.tr = self.cell = None
        if tag == "th" and self.tr is not None:
            self.headers.append(None)
            self.th_parts.append([len(self.headers) - 1, [], len(self.stack) - 1])

    def handle_endtag(self, tag):
        # An end tag closes nothing outside the innermost open table.
        scope = self.tables[-1][2] if self.tables else 0
        if tag in VOID_TAGS or tag not in self.stack[scope:]:
            return
        if tag == "table" and self.tables:
            self._close_table()
        depth = len(self.stack) - 1 - self.stack[::-1].index(tag)
        self._finish_th(depth)
        if self.cell is not None and depth <= self.cell[2]:
            self._close_cell()
        if self.tr is not None and depth <= self.tr_depth:
            self._close_tr()
        del self.stack[depth:]

    def _finish_th(self, depth: int) -> None:
        while self.th_parts and self.th_parts[-1][2] >= depth:
            idx, parts, _ = self.th_parts.pop()
            self.headers[idx] = "".join(parts)

    def handle_data(self, data):
        for cell in self._open_cells():
            cell[1].append(data)
        for th in self.th_parts:
            th[1].append(data)

    def feed_plain(self, html: str) -> bool:
        """As ``feed``, several times faster, for a page of well-formed tags. False if it
        has anything else: then only a new parser's ``feed`` gives its rows."""
        at = html.find("<")
        if at < 0:
            return False
        inside = None
        for m in PLAIN_TOKEN.finditer(html, at):
            if m.start() != at:
                return False
            at = m.end()
            end, tag, attrs, text = m.groups()
            tag = tag and tag.lower()
            if inside and not (end and tag == inside):
                return False
            inside = None
            if end:
                if attrs:
                    return False
                self.handle_endtag(tag)
            elif tag:
                if tag in TEXT_TAGS:
                    if "&" in text:
                        return False
                    inside = tag
                links = []
                if tag == "a" and attrs:
                    if "&" in attrs:
                        return False
                    links = [(k.lower(), v) for k, v in LINK_TARGET.findall(attrs)]
                self.handle_starttag(tag, links)
            if text and (self.tr is not None or self.tables or self.th_parts):
                self.handle_data(unescape(text) if "&" in text else text)
        return at == len(html) and not inside

    def finish(self) -> None:
        self.close()
        self._finish_th(0)
        while self.tables:
            self._close_table()
        self._close_tr()


def parse_tr_rows(html: str) -> tuple[list[dict], list[str]]:
    """Rows (dicts) and header texts of one page."""
    p = _TableRows()
    if not p.feed_plain(html):
        p = _TableRows()
        p.feed(html)
    p.finish()
    return p.rows, p.headers


def _parse_batches(carry: list[str]):
    cols = [f.name for f in TR_SCHEMA.fields] + carry

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            extra = [pdf[c] for c in carry]
            for j, (page_id, html) in enumerate(zip(pdf["page_id"], pdf["html"])):
                if html is None:
                    continue
                rows, headers = parse_tr_rows(html)
                h = len(headers)
                ragged = None
                for i, r in enumerate(rows):
                    if i >= 1 and len(r["tags"]) != h:
                        ragged = i
                        break
                tail = tuple(e.iloc[j] for e in extra)
                for i, r in enumerate(rows):
                    out.append((int(page_id), i, r["table_idx"], r["row_in_table"], r["tags"],
                                r["texts"], r["links"], r["th_before"], headers, ragged) + tail)
            yield pd.DataFrame(out, columns=cols)

    return parse


def page_rows(pages: DataFrame, carry: list[str] | None = None, spread: bool = True) -> DataFrame:
    """One row per ``<tr>`` of every page (columns of ``TR_SCHEMA`` plus the
    ``carry`` columns copied from the page).

    ``pages`` needs ``page_id`` and ``html``; rows with NULL html give none.
    Parsing costs far more than moving the pages, which often come in a few large
    files, so pages are first spread by page id; pass ``spread=False`` for
    pages that are well spread already."""
    carry = list(carry or [])
    schema = StructType(TR_SCHEMA.fields + [pages.schema[c] for c in carry])
    src = pages.select("page_id", "html", *carry)
    if spread:
        # With a number of its own this is no shuffle that Spark merges into few tasks.
        spark = pages.sparkSession
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        src = src.repartition(tasks, "page_id")
    return src.mapInPandas(_parse_batches(carry), schema)


def ok_pages(stat_pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a body."""
    return stat_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
