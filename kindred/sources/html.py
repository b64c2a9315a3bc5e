"""Rows of the first HTML table of each page, extracted on the executors.

Pages are parsed with the standard library's ``html.parser`` inside
``mapInPandas``, so each task handles its own batch of pages and only the
extracted rows leave Python. Cell text is the cell's content without markup,
with entities decoded, each ``<br>`` turned into a separator (two spaces by
default) and the ends trimmed of white space. A cell whose closing tag is
missing ends at the next cell or row end.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BR_SEPARATOR = "  "

ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class FirstTableParser(HTMLParser):
    """Collects the header texts and body rows of the first <table> of a document.

    A table nested inside a cell contributes only its text to that cell.
    """

    def __init__(self, br: str = BR_SEPARATOR):
        super().__init__(convert_charrefs=True)
        self.br = br
        self.depth = 0
        self.done = False
        self.header: list[str] | None = None
        self.rows: list[list[str]] = []
        self._row: list[tuple[str, str]] | None = None
        self._cell: list[str] | None = None
        self._cell_tag = ""

    def _in_table(self) -> bool:
        return self.depth == 1 and not self.done

    def _end_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append((self._cell_tag, "".join(self._cell).strip()))
        self._cell = None

    def _end_row(self) -> None:
        self._end_cell()
        if self._row is not None:
            if self.header is None:
                self.header = [text for tag, text in self._row if tag == "th"]
            tds = [text for tag, text in self._row if tag == "td"]
            if tds:
                self.rows.append(tds)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            return
        if not self._in_table():
            return
        if tag == "tr":
            self._end_row()
            self._row = []
        elif tag in ("td", "th"):
            self._end_cell()
            if self._row is None:
                self._row = []
            self._cell = []
            self._cell_tag = tag
        elif tag == "br" and self._cell is not None:
            self._cell.append(self.br)

    def handle_startendtag(self, tag, attrs):
        if tag == "br" and self._in_table() and self._cell is not None:
            self._cell.append(self.br)

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._end_row()
                self.done = True
            return
        if not self._in_table():
            return
        if tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            self._end_row()

    def handle_data(self, data):
        if self.depth >= 1 and not self.done and self._cell is not None:
            self._cell.append(data)

    def close(self):
        super().close()
        if self.depth >= 1 and not self.done:
            self._end_row()
            self.done = True


def first_table(html: str, br: str = BR_SEPARATOR) -> tuple[list[str], list[list[str]]] | None:
    """(header, body rows) of the first table in ``html``, or None without a table."""
    parser = FirstTableParser(br)
    parser.feed(html)
    parser.close()
    if parser.depth == 0 and not parser.done:
        return None
    return parser.header or [], parser.rows


def html_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                    br: str = BR_SEPARATOR) -> DataFrame:
    """One row per body row of the first table of every page with non-null HTML."""

    def extract(batches):
        for pdf in batches:
            out_ids, out_nos, out_headers, out_cells = [], [], [], []
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                if html is None or not isinstance(html, str):
                    continue
                parsed = first_table(html, br)
                if parsed is None:
                    continue
                header, rows = parsed
                for i, cells in enumerate(rows, start=1):
                    out_ids.append(int(pid))
                    out_nos.append(i)
                    out_headers.append(header)
                    out_cells.append(cells)
            if not out_ids:
                continue
            yield pd.DataFrame(
                {"page_id": out_ids, "row_no": out_nos, "header": out_headers, "cells": out_cells},
                columns=["page_id", "row_no", "header", "cells"],
            )

    return pages.select(id_col, html_col).where(pages[html_col].isNotNull()).mapInPandas(extract, ROW_SCHEMA)
